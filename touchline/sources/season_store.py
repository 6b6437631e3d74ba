"""Parquet tables keyed by (league_id, season) that are replaced season by season.

Rows are dealt to a fixed number of folders by the hash of their league-season,
so files grow with the data and not with the number of seasons. A folder's rows
are rebalanced into files of the size that adaptive execution aims at.

A folder also holds seasons that a replacement leaves as they are. So its new rows
are first stored in full beside it, and then moved in. If a job stops in between,
``finish_replacement``, which every later write begins with, moves them in again.
The first rows of a table have no other seasons beside them and are written in place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.session import stored
from touchline.sources.tables import ROWS_TOGETHER

SEASON = ["league_id", "season"]
FOLDER = "season_folder"
FOLDERS = 16
#: Where a replacement waits to be moved in, and the folders it has yet to replace. Readers of the table skip both.
NEW_ROWS, PENDING = "_replacement/rows", "_replacement/pending"


def _with_folder(rows: DataFrame) -> DataFrame:
    return rows.withColumn(FOLDER, F.pmod(F.xxhash64(*SEASON), F.lit(FOLDERS)).cast("int"))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if there is none yet. Other failures are raised."""
    found = _read(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def _balanced(rows: DataFrame) -> DataFrame:
    return _with_folder(rows).hint("rebalance", F.col(FOLDER))


def _distinct(rows: DataFrame, size: int) -> DataFrame:
    """Each of about ``size`` rows once, in partitions that hold whole seasons of a single folder.

    So one shuffle removes the copies and deals the rows to their folders.
    """
    shares = max(1, -(-size // (FOLDERS * ROWS_TOGETHER)))
    place = F.col(FOLDER) * shares + F.pmod(F.hash(*SEASON), F.lit(shares))
    return _with_folder(rows).withColumn("place", place).repartitionById(FOLDERS * shares, "place").distinct().drop("place")


def write_seasons(rows: DataFrame, path: str, seasons: DataFrame | None = None, repeated: int | None = None) -> None:
    """Replace the table at ``path``, or only the given league-seasons of it.

    ``seasons`` holds (league_id, season) rows; those that ``rows`` has nothing for are
    cleared. Rows of ``rows`` outside of them are left out. A stop at any point
    loses no row of the other seasons, once the next write has begun.

    ``repeated`` is given for rows that may hold copies, which are written once: about how many rows there are.
    """
    spark = rows.sparkSession
    dealt = _balanced if repeated is None else lambda found: _distinct(found, repeated)
    if seasons is not None:
        finish_replacement(spark, path)
        if _read(spark, path, rows.schema) is None:
            rows, seasons = rows.join(seasons.select(*SEASON), SEASON, "left_semi").select(*rows.columns), None
    if seasons is None:
        dealt(rows).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(FOLDER).parquet(path)
        return
    seasons = stored(seasons.select(*SEASON).distinct(), "replaced-seasons")
    touched = stored(_with_folder(seasons).select(FOLDER).distinct(), "replaced-folders")  # at most FOLDERS rows
    kept = read_or_empty(spark, path, _with_folder(rows).schema).join(touched, FOLDER, "left_semi")
    replacing = rows.join(seasons, SEASON, "left_semi")
    if repeated is not None:
        replacing = _distinct(replacing, repeated).drop(FOLDER)
    merged = kept.join(seasons, SEASON, "left_anti").select(*rows.columns).unionByName(replacing)
    _with_folder(merged).write.mode("overwrite").parquet(f"{path}/{NEW_ROWS}")
    # From here on the replacement can be finished without its inputs.
    touched.coalesce(1).write.mode("overwrite").parquet(f"{path}/{PENDING}")
    finish_replacement(spark, path)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Carry out the replacement that is stored at ``path``, if it isn't done yet.

    Only the table's writer may call this. Doing it again changes nothing.
    """
    pending = read_or_empty(spark, f"{path}/{PENDING}", StructType().add(FOLDER, "integer"))
    touched = {r[0] for r in pending.collect()}  # at most FOLDERS
    if not touched:
        return
    _move_in(spark.read.parquet(f"{path}/{NEW_ROWS}"), path, touched)
    spark.createDataFrame([], pending.schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/{PENDING}")


def _move_in(rows: DataFrame, path: str, touched: set[int]) -> None:
    """Replace the touched folders by ``rows``."""
    (rows.hint("rebalance", F.col(FOLDER)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(FOLDER).parquet(path))
    left = {r[0] for r in rows.select(FOLDER).distinct().collect()}
    for folder in touched - left:  # a dynamic overwrite keeps folders that get no rows
        rows.drop(FOLDER).limit(0).write.mode("overwrite").parquet(f"{path}/{FOLDER}={folder}")

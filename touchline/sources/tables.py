"""Readers for the results feed tables and the curated current-match table.

The feed has four tables, one Parquet dataset each, in one folder:

* ``leagues``: one row per league, with its short code and team count;
* ``season_files``: one row per delivered season file (feed or archived CSV);
* ``match_results``: one row per match record of a feed file, replays included;
* ``legacy_lines``: one row per physical line of an archived CSV file.

A league and season is delivered again and again; the latest feed file wins.
``current_matches`` turns the raw records into the curated match table that
almost every other job reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.results import season_label

# Match record columns as the season files carry them, in file order.
MATCH_COLUMNS = [
    "Country", "Div", "Date", "Time", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR",
    "HTHG", "HTAG", "HTR", "Referee", "HS", "AS", "HST", "AST", "HF", "AF", "HC", "AC",
    "HY", "AY", "HR", "AR",
]
# The integer columns among them: goals, half-time goals and statistics.
INT_COLUMNS = ["FTHG", "FTAG", "HTHG", "HTAG", "HS", "AS", "HST", "AST", "HF", "AF",
               "HC", "AC", "HY", "AY", "HR", "AR"]
CURRENT_COLUMNS = ["league_id", "season", "file_id", "row_no", *MATCH_COLUMNS, "ingested_at"]
CURRENT_KEY = ["league_id", "season", "file_id", "row_no"]
# Columns the result jobs read: teams, goals and result code.
RESULT_COLUMNS = ["HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR"]
# Columns the fixture jobs read in addition: date and shot counts.
FIXTURE_COLUMNS = RESULT_COLUMNS + ["Date", "HS", "AS", "HST", "AST"]

#: Match records that a task takes at a time.
ROWS_TOGETHER = 50_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed table from ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def dealt_by_season(matches: DataFrame, size: int) -> DataFrame:
    """The rows dealt by league-season to partitions of about ``ROWS_TOGETHER`` rows, ``size`` being their number.

    Records of a file stay together and compress well, and whatever is grouped or
    joined by league-season afterwards needs no further shuffle. As partitions grow
    in number and not in size, the sorts of later steps fit into memory.
    """
    return matches.repartition(max(1, -(-size // ROWS_TOGETHER)), "league_id", "season")


@dataclass
class FeedTables:
    """The four feed tables as DataFrames."""

    leagues: DataFrame
    season_files: DataFrame
    match_results: DataFrame
    legacy_lines: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "FeedTables":
        return cls(
            leagues=read_table(spark, base_dir, "leagues"),
            season_files=read_table(spark, base_dir, "season_files"),
            match_results=read_table(spark, base_dir, "match_results"),
            legacy_lines=read_table(spark, base_dir, "legacy_lines"),
        )


def season_file_catalog(season_files: DataFrame, leagues: DataFrame) -> DataFrame:
    """Index every delivered file with its league, season label and version.

    Within a league and season, files are ordered by ``delivered_at`` and then
    ``file_id``; ``version`` is the 1-based place in that order and
    ``is_latest`` marks the last one. The window groups hold the deliveries of
    one league-season, a handful of rows.
    """
    files = season_files.select(
        "file_id", "league_id", season_label("file_name").alias("season"), "kind", "delivered_at")
    order = Window.partitionBy("league_id", "season").orderBy("delivered_at", "file_id")
    whole = Window.partitionBy("league_id", "season")
    codes = leagues.select("league_id", "div_code")
    return (files
            .withColumn("version", F.row_number().over(order).cast("int"))
            .withColumn("is_latest", F.col("version") == F.count(F.lit(1)).over(whole))
            .join(codes, "league_id", "left")
            .select("file_id", "league_id", "div_code", "season", "kind", "delivered_at",
                    "version", "is_latest"))


def latest_feed_files(season_files: DataFrame) -> DataFrame:
    """One row per (league_id, season): the feed file that replaces all others.

    The greatest ``delivered_at`` wins and ties go to the greater ``file_id``.
    A plain aggregation, so it combines map-side however many files arrive.
    """
    return (season_files.where(F.col("kind") == "feed")
            .select("file_id", "league_id", season_label("file_name").alias("season"),
                    "delivered_at")
            .groupBy("league_id", "season")
            .agg(F.max_by("file_id", F.struct("delivered_at", "file_id")).alias("file_id")))


def current_matches(match_results: DataFrame, season_files: DataFrame,
                    columns: list[str] | None = None) -> DataFrame:
    """The curated match table: the latest feed delivery of every league-season.

    Rows of older deliveries are dropped, and exact replays (equal ``file_id``
    and ``row_no``) count once. Values stay as delivered. The join against the
    one-row-per-league-season table of latest files is left to adaptive
    execution, which broadcasts it when its measured size allows.

    Rows are dealt by league-season before replays are removed.

    ``columns`` narrows the table to the keys plus those match columns, so a
    job reads only what it uses from the Parquet scan.
    """
    latest = latest_feed_files(season_files)
    kept = match_results.join(latest, "file_id", "inner")
    wanted = CURRENT_COLUMNS if columns is None else (
        CURRENT_KEY + [c for c in CURRENT_COLUMNS if c in columns and c not in CURRENT_KEY])
    # Replayed records are exact copies of each other (equal in every column,
    # not only in file_id and row_no), so a hash distinct over any projection
    # that keeps the key removes them.
    return dealt_by_season(kept.select(*wanted), match_results.count()).distinct()


def load_current_matches(spark: SparkSession, base_dir: str,
                         columns: list[str] | None = None) -> DataFrame:
    """Read the feed tables under ``base_dir`` and build the current matches."""
    return current_matches(read_table(spark, base_dir, "match_results"),
                           read_table(spark, base_dir, "season_files"), columns)


def with_week_block(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add ``n_teams``, the round size ``b = n_teams div 2`` and ``mw``.

    ``mw = row_no div b + 1`` is the week block of a match: dates play no part,
    file position does.
    """
    sizes = leagues.select("league_id", "n_teams")
    return (matches.join(sizes, "league_id", "left")
            .withColumn("b", F.expr("n_teams div 2").cast("int"))
            .withColumn("mw", (F.expr("row_no div b") + 1).cast("int")))

"""What a new delivery of a season file changes against the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.results import season_label, team_key
from touchline.sources.tables import MATCH_COLUMNS

#: The columns of a match that a later delivery can correct, in code-point order.
COMPARED = sorted(set(MATCH_COLUMNS) - {"HomeTeam", "AwayTeam"})


def delivery_changes(match_results: DataFrame, season_files: DataFrame) -> DataFrame:
    """One row per match that a feed file adds, removes or corrects against the delivery before it.

    The feed files of a league-season are ordered by ``delivered_at`` and then
    ``file_id``. A match is known by its two team names, in lower case and without
    outer white space; of several records of it in one file the last one stands.
    Nulls equal each other. The first file of a league-season gives no rows, and a
    file without records removes every match of the one before.

    Every record takes part in up to two comparisons: as the newer side in that of
    its own file, and as the older side in that of the next file. Both sides then
    meet in one grouping by file and match, so nothing is joined with itself.
    """
    order = Window.partitionBy("league_id", season_label("file_name")).orderBy("delivered_at", "file_id")
    files = season_files.where(F.col("kind") == "feed").select(
        "file_id", F.lag("file_id").over(order).alias("previous"), F.lead("file_id").over(order).alias("next"))

    def side(compared: F.Column, previous: str, newer: bool) -> F.Column:
        return F.struct(compared.alias("compared"), F.col(previous).alias("previous_file_id"), F.lit(newer).alias("newer"))

    sides = F.array(side(F.when(F.col("previous").isNotNull(), F.col("file_id")), "previous", True),
                    side(F.col("next"), "file_id", False))
    record = F.struct("row_no", *COMPARED)
    records = (match_results.join(files, "file_id")
               .select(team_key("HomeTeam").alias("home"), team_key("AwayTeam").alias("away"), record.alias("record"), F.inline(sides))
               .where(F.col("compared").isNotNull()))
    matches = records.groupBy(F.col("compared").alias("file_id"), "home", "away", "previous_file_id").agg(
        F.max(F.when(~F.col("newer"), F.col("record"))).alias("old"),
        F.max(F.when(F.col("newer"), F.col("record"))).alias("new"))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in COMPARED]))
    return (matches.withColumn("changed_columns", F.when(both, differing).otherwise(F.array().cast("array<string>")))
            .where(~both | (F.size("changed_columns") > 0))
            .select("file_id", "home", "away", "previous_file_id",
                    F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
                    "changed_columns", F.col("old.row_no").alias("old_row_no"), F.col("new.row_no").alias("new_row_no")))

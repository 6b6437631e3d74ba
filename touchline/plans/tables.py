"""Batch jobs that write the curated tables.

A full run replaces the whole table, so seasons that no longer yield rows are
gone from it. A run on given seasons (those with a new delivery, say) replaces
exactly these. Re-running a job on the same input gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import preprocess as pp
from touchline.operators import seasons as ss
from touchline.operators.team_names import team_names, with_team_names
from touchline.plans import reports
from touchline.sources.season_store import write_seasons
from touchline.sources.tables import (FeedTables, current_matches, latest_feed_files)

PARTITION = ["league_id", "season"]


def write_current_matches(spark: SparkSession, base_dir: str, path: str,
                          seasons: DataFrame | None = None) -> None:
    """Write the curated current matches, keyed by league, season and row_no.

    With ``seasons`` (league_id, season rows, e.g. those with a delivery
    since the last run) only those league-seasons are rebuilt and replaced.
    """
    t = FeedTables.load(spark, base_dir)
    files = t.season_files
    if seasons is not None:
        wanted = latest_feed_files(files).join(seasons.select(*PARTITION).distinct(), PARTITION,
                                               "left_semi")
        files = files.join(wanted.select("file_id"), "file_id", "left_semi")
    write_seasons(current_matches(t.match_results, files), path, seasons)


def write_renamed_matches(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the current matches with one name for every team of a league."""
    current = reports.current_matches(spark, base_dir)
    write_seasons(with_team_names(current, team_names(current)), path)


def seasons_delivered_since(season_files: DataFrame, since) -> DataFrame:
    """League-seasons with any delivery after ``since`` (a timestamp or string)."""
    return (season_files.where(F.col("delivered_at") > F.lit(since).cast("timestamp"))
            .select("league_id", F.substring("file_name", 1, 4).alias("season")).distinct())


def write_match_features(spark: SparkSession, base_dir: str, path: str,
                         rule: str = "week_block") -> None:
    """Write the feature table keyed by league, season and row_no."""
    write_seasons(reports.match_features(spark, base_dir, rule=rule), path)


def write_design_table(spark: SparkSession, base_dir: str, path: str) -> list[str]:
    """Write the design matrix; returns the feature names in design order."""
    design, names = reports.design_table(spark, base_dir)
    write_seasons(design, path)
    return names


def write_all_matches(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the unified match table (feed and archived rows)."""
    write_seasons(reports.all_matches(spark, base_dir), path)


def write_quarantine(spark: SparkSession, base_dir: str, clean_path: str,
                     quarantine_path: str) -> None:
    """Write trusted current matches apart from quarantined ones (with reasons)."""
    clean, flagged = ss.split_quarantine(reports.current_matches(spark, base_dir))
    write_seasons(clean, clean_path)
    write_seasons(flagged, quarantine_path)


def write_split(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the train/test assignment of the design rows."""
    write_seasons(pp.stratified_split(reports.design_matrix(spark, base_dir)), path)

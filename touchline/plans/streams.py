"""Streaming jobs: feed records in, curated tables and live reports out.

Each job reads ``match_results`` of a feed folder as a file stream (new
Parquet files landing in the folder are picked up as they arrive), merges
every micro-batch into a curated current-match table and refreshes the
reports it keeps. Progress and tables live under the session's shared
checkpoint folder (``spark.checkpoint.dir``), so a stopped job restarted
with the same folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.fixtures import FIXTURE_INPUTS
from touchline.session import scratch_path
from touchline.sources.tables import CURRENT_KEY, FIXTURE_COLUMNS, RESULT_COLUMNS, read_table
from touchline.streaming.curation import (CurationStream, set_aside_records, standings_partials,
                                          team_total_partials)


# As a pattern, since a stream reads a plain path only if it is a folder, and the
# table may be one file or a folder of part files.
MATCH_RESULTS = "match_results.parque[t]"
REPORTS = {"standings": standings_partials, "team_totals": team_total_partials,
           "quarantine": set_aside_records}


def curation_stream(spark: SparkSession, base_dir: str, store: str | None = None,
                    checkpoint: str | None = None, source_dir: str | None = None,
                    files_per_batch: int | None = None,
                    reports: tuple[str, ...] = tuple(REPORTS),
                    columns: list[str] | None = None) -> CurationStream:
    """A stream over ``source_dir`` (default: the feed folder's match_results)
    that keeps the given ``reports`` besides the current matches.

    ``columns`` narrows the current matches to their keys plus those match columns,
    so a stream that is run for a report stores only what the report reads.
    """
    records = read_table(spark, base_dir, "match_results")
    if columns is not None:
        records = records.select(*[c for c in records.columns if c in CURRENT_KEY or c in columns])
    root = scratch_path(spark, "stream") if store is None or checkpoint is None else None
    return CurationStream(
        spark=spark,
        source_dir=source_dir or f"{base_dir}/{MATCH_RESULTS}",
        season_files=lambda: read_table(spark, base_dir, "season_files"),
        store=store or f"{root}/tables",
        checkpoint=checkpoint or f"{root}/progress",
        record_schema=records.schema,
        derived=[(name, REPORTS[name]) for name in reports],
        files_per_batch=files_per_batch,
    )


def _run(spark: SparkSession, base_dir: str, *reports: str, columns: list[str] | None = None) -> CurationStream:
    stream = curation_stream(spark, base_dir, reports=reports, columns=columns)
    stream.run_to_end()
    return stream


def stream_current_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated current-match table after the stream has been read."""
    stream = _run(spark, base_dir)
    return stream.read("current").select(
        "league_id", "season", "file_id", "row_no", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR")


def stream_league_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live standings after the stream has been read."""
    stream = _run(spark, base_dir, "standings", columns=RESULT_COLUMNS)
    return stream.read("standings").select(
        "league_id", "season", "team", "played", "points", "goal_diff", "position")


def team_totals_from_partials(partials: DataFrame) -> DataFrame:
    """All-time team totals from per-season partial totals."""
    return partials.groupBy("team").agg(
        *[F.sum(c).cast("long").alias(c)
          for c in ("games", "points", "goals_for", "goals_against")])


def stream_team_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time team totals maintained by the stream; bad codes are quarantined."""
    stream = _run(spark, base_dir, "team_totals", "quarantine", columns=FIXTURE_COLUMNS)
    return team_totals_from_partials(stream.read("team_totals"))


def stream_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records that the streaming totals set aside, with the reasons, after the stream has been read."""
    return _run(spark, base_dir, "quarantine", columns=[*RESULT_COLUMNS, *FIXTURE_INPUTS]).read("quarantine")

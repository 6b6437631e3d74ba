"""The match feature job: running state, form and the home-win label.

One row per match of a complete season after the first three week blocks.
The state is computed over the whole season (weeks 1-3 feed later totals)
and only then trimmed, so the week filter must stay after the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.results import home_win_label
from touchline.operators.seasons import complete_seasons_with_block
from touchline.operators.team_games import running_state, running_states

FORM_COLUMNS = ["HM1", "AM1", "HM2", "AM2", "HM3", "AM3"]
NUMERIC_COLUMNS = ["HTGD", "ATGD", "HTP", "ATP"]
FEATURE_COLUMNS = NUMERIC_COLUMNS + FORM_COLUMNS
KEY = ["league_id", "season", "row_no"]


def match_features(matches: DataFrame, leagues: DataFrame, rule: str = "week_block",
                   warmup_weeks: int = 3) -> DataFrame:
    """Label, per-week running state and form for every complete-season match.

    ``HTGD``, ``ATGD``, ``HTP`` and ``ATP`` are divided by the week block
    ``MW`` (not by games played). ``rule`` selects the week-block lookup or
    the leak-free one (see ``running_state``).
    """
    complete = complete_seasons_with_block(matches, leagues)
    state = running_state(complete, rule=rule)
    kept = state.where(F.col("mw") > warmup_weeks)
    per_week = [(F.col(c) / F.col("mw")).cast("double").alias(c) for c in NUMERIC_COLUMNS]
    return kept.select(*KEY, home_win_label("FTR").alias("label"), *per_week, *FORM_COLUMNS)


def alignment_differences(matches: DataFrame, leagues: DataFrame, warmup_weeks: int = 3) -> DataFrame:
    """Per complete season: feature rows, and rows where the two alignment rules differ.

    One scan over the matches answers both. Doubles are compared after rounding
    to 9 decimals; nulls compare equal to each other (null-safe equality).
    """
    both = running_states(complete_seasons_with_block(matches, leagues), ["week_block", "leak_free"])
    same = F.lit(True)
    for c in FEATURE_COLUMNS:
        left, right = F.col(f"week_block.{c}"), F.col(f"leak_free.{c}")
        if c in NUMERIC_COLUMNS:
            left, right = F.round(left / F.col("mw"), 9), F.round(right / F.col("mw"), 9)
        same = same & left.eqNullSafe(right)
    return both.where(F.col("mw") > warmup_weeks).groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(same, 0).otherwise(1)).cast("long").alias("n_differ"))


def dataset_summary(features: DataFrame) -> DataFrame:
    """Matches, feature count, home wins and home-win rate in percent."""
    return features.agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.lit(len(FEATURE_COLUMNS)).cast("int").alias("n_features"),
        F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("n_homewins"),
    ).withColumn("win_rate", F.when(F.col("n_matches") > 0,
                                    100.0 * F.col("n_homewins") / F.col("n_matches")))

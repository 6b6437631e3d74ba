"""Season-level reports and checks over the current matches.

Per-season counts are aggregations keyed by (league_id, season); where rows
must keep their detail (complete seasons, latest results) the small
aggregated table is joined back instead of counting in a window, so a
league-season with a huge number of rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.results import goal_result, parse_match_date, team_result
from touchline.sources.tables import CURRENT_COLUMNS, INT_COLUMNS

SEASON_KEY = ["league_id", "season"]


def season_counts(matches: DataFrame) -> DataFrame:
    """Rows per (league_id, season)."""
    return matches.groupBy(*SEASON_KEY).agg(F.count(F.lit(1)).alias("n_rows"))


def complete_seasons(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Rows of league-seasons with exactly n·(n−1) matches, plus their week block.

    ``mw = row_no div (n_teams div 2) + 1``. Shorter seasons (the one in
    progress, seasons stopped early) and longer ones go.
    """
    sizes = leagues.select("league_id", "n_teams")
    complete = (season_counts(matches).join(sizes, "league_id")
                .where(F.col("n_rows") == F.col("n_teams") * (F.col("n_teams") - 1))
                .select(*SEASON_KEY, "n_teams"))
    rows = matches.join(complete, SEASON_KEY, "inner")
    rows = rows.withColumn("mw", (F.expr("row_no div (n_teams div 2)") + 1).cast("int"))
    cols = [c for c in CURRENT_COLUMNS if c not in ("file_id", "ingested_at")]
    ordered = cols[:3] + ["mw"] + cols[3:]
    return rows.select(*ordered)


def complete_seasons_with_block(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Complete-season rows keeping every current column plus ``mw``."""
    sizes = leagues.select("league_id", "n_teams")
    complete = (season_counts(matches).join(sizes, "league_id")
                .where(F.col("n_rows") == F.col("n_teams") * (F.col("n_teams") - 1))
                .select(*SEASON_KEY, "n_teams"))
    return (matches.join(complete, SEASON_KEY, "inner")
            .withColumn("mw", (F.expr("row_no div (n_teams div 2)") + 1).cast("int")))


def season_shapes(matches: DataFrame, season_files: DataFrame) -> DataFrame:
    """Rows and header width of each current season; flags the widest.

    The greatest width is a scalar subquery over the small per-season table,
    evaluated once; a window without partitions would pull every season into
    one task.
    """
    widths = season_files.select(
        "file_id", F.size(F.split(F.col("header"), ",")).cast("int").alias("n_columns"))
    shapes = (matches.groupBy(*SEASON_KEY, "file_id").agg(F.count(F.lit(1)).alias("n_rows"))
              .join(widths, "file_id", "left"))
    widest = shapes.agg(F.max("n_columns")).scalar()
    return shapes.select(*SEASON_KEY, "n_rows", "n_columns",
                         F.coalesce(F.col("n_columns") == widest, F.lit(False)).alias("is_widest"))


def duplicate_pairings(matches: DataFrame) -> DataFrame:
    """Home-away pairings listed more than once in one league-season."""
    return (matches.groupBy(*SEASON_KEY, "HomeTeam", "AwayTeam")
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("row_no")).alias("row_nos"))
            .where(F.col("n") > 1))


def distinct_teams(matches: DataFrame) -> DataFrame:
    """Distinct home team names of each league-season, compared exactly."""
    return matches.select(*SEASON_KEY, F.col("HomeTeam").alias("team")).distinct()


def win_baseline(complete_rows: DataFrame, code: str) -> DataFrame:
    """Per season, the accuracy of always predicting result ``code``."""
    hit = F.when(F.col("FTR") == code, 1).otherwise(0)
    return complete_rows.groupBy(*SEASON_KEY).agg(
        F.count(F.lit(1)).alias("matches"), F.avg(hit).cast("double").alias("accuracy"))


def mean_baseline(baseline: DataFrame) -> DataFrame:
    """Unweighted mean of per-season accuracies, with the number of seasons."""
    return baseline.agg(F.count(F.lit(1)).alias("n_seasons"),
                        F.avg("accuracy").cast("double").alias("mean_accuracy"))


def team_home_goals(matches: DataFrame, leagues: DataFrame, div_code: str, season: str,
                    team: str) -> DataFrame:
    """Home goals of one team in one league-season: one row, 0 when none."""
    league = leagues.where(F.col("div_code") == div_code).select("league_id")
    rows = (matches.where((F.col("season") == season) & (F.col("HomeTeam") == team))
            .join(league, "league_id", "left_semi"))
    return rows.agg(F.coalesce(F.sum("FTHG"), F.lit(0)).cast("long").alias("home_goals"))


def home_goals_by_team(matches: DataFrame) -> DataFrame:
    """Home goals of every team in every league-season."""
    return (matches.groupBy(*SEASON_KEY, F.col("HomeTeam").alias("team"))
            .agg(F.coalesce(F.sum("FTHG"), F.lit(0)).cast("long").alias("home_goals")))


def season_summary(matches: DataFrame) -> DataFrame:
    """Matches, result split, goals and home-win rate of every league-season."""
    def count_code(code):
        return F.sum(F.when(F.col("FTR") == code, 1).otherwise(0)).cast("long")

    both = F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull()
    out = matches.groupBy(*SEASON_KEY).agg(
        F.count(F.lit(1)).alias("matches"), count_code("H").alias("home_wins"),
        count_code("D").alias("draws"), count_code("A").alias("away_wins"),
        F.coalesce(F.sum(F.when(both, F.col("FTHG") + F.col("FTAG"))), F.lit(0))
        .cast("long").alias("goals"))
    return out.withColumn("home_win_rate", (F.col("home_wins") / F.col("matches")).cast("double"))


def latest_results(matches: DataFrame, n: int = 5, newest: bool = True) -> DataFrame:
    """The last (or, with ``newest=False``, first) ``n`` matches in file order
    of every league-season.

    ``row_number() <= n`` is planned as a group limit that keeps only the top
    rows per season on the map side, before the shuffle.
    """
    position = F.col("row_no").desc() if newest else F.col("row_no").asc()
    order = Window.partitionBy(*SEASON_KEY).orderBy(position)
    return (matches.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") <= n)
            .select(*SEASON_KEY, "row_no", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR"))


def current_form(matches: DataFrame, season: str = "2026", n: int = 5) -> DataFrame:
    """Each team's last ``n`` results of the given season, newest first."""
    rows = matches.where(F.col("season") == season).select(
        "league_id", "row_no", F.inline(F.array(
            F.struct(F.col("HomeTeam").alias("team"), F.lit(0).alias("side_order"),
                     team_result("FTR", "H").alias("result")),
            F.struct(F.col("AwayTeam").alias("team"), F.lit(1).alias("side_order"),
                     team_result("FTR", "A").alias("result")))))
    order = Window.partitionBy("league_id", "team").orderBy(
        F.col("row_no").desc(), F.col("side_order").desc())
    ranked = rows.withColumn("_rank", F.row_number().over(order))
    counts = rows.groupBy("league_id", "team").agg(F.count(F.lit(1)).alias("games"))
    recent = (ranked.where(F.col("_rank") <= n).groupBy("league_id", "team")
              .agg(F.array_sort(F.collect_list(F.struct("_rank", "result"))).alias("r")))
    return (recent.join(counts, ["league_id", "team"])
            .select("league_id", "team", F.array_join(F.col("r.result"), "").alias("form"),
                    "games"))


def late_results(matches: DataFrame, max_days: int = 7) -> DataFrame:
    """Results that landed more than ``max_days`` whole days after the match."""
    dated = matches.where(F.col("Date").isNotNull()).withColumn("match_date",
                                                                parse_match_date("Date"))
    # Seconds from midnight UTC of the match date, whatever the session time zone.
    seconds = F.unix_seconds("ingested_at") - F.unix_date("match_date").cast("long") * 86400
    delay = F.floor(seconds / 86400).cast("int")
    return (dated.where(F.col("match_date").isNotNull())
            .withColumn("delay_days", delay)
            .where(F.col("delay_days") > max_days)
            .select(*SEASON_KEY, "row_no", "match_date", "ingested_at", "delay_days"))


def approx_distinct_teams(matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct team names per country (HyperLogLog++ sketches).

    Each task builds one sketch per country and only the sketches are
    shuffled, so a country holding a large share of rows costs no skew.
    """
    names = matches.select("Country", F.explode(F.array("HomeTeam", "AwayTeam")).alias("team"))
    return names.groupBy("Country").agg(F.approx_count_distinct("team", rsd).alias("approx_teams"))


def approx_goal_quantiles(matches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of goals per match per league.

    ``percentile_approx`` merges per-task quantile summaries; its rank error
    is at most ``n / accuracy``.
    """
    goals = (matches.where(F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull())
             .select("league_id", (F.col("FTHG") + F.col("FTAG")).alias("g")))
    q = F.percentile_approx("g", [0.5, 0.9], accuracy)
    return goals.groupBy("league_id").agg(q.alias("q")).select(
        "league_id", F.col("q")[0].cast("int").alias("q50"), F.col("q")[1].cast("int").alias("q90"))


def result_quarantine(matches: DataFrame) -> DataFrame:
    """One row per (match, reason) for records a results job cannot trust."""
    goals_ok = F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull()
    known = F.coalesce(F.col("FTR").isin("H", "D", "A"), F.lit(False))
    mismatch = goals_ok & ~F.coalesce(F.col("FTR") == goal_result("FTHG", "FTAG"), F.lit(False))
    blank_edges = r"^\s|\s$"
    whitespace = (F.coalesce(F.col("HomeTeam").rlike(blank_edges), F.lit(False))
                  | F.coalesce(F.col("AwayTeam").rlike(blank_edges), F.lit(False)))
    negative = F.lit(False)
    for c in INT_COLUMNS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    checks = [
        ("null_goals", ~goals_ok),
        ("bad_result", ~known),
        ("result_mismatch", mismatch),
        ("null_date", F.col("Date").isNull()),
        ("same_team", F.coalesce(F.col("HomeTeam") == F.col("AwayTeam"), F.lit(False))),
        ("team_whitespace", whitespace),
        ("negative", negative),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    return (matches.select(*SEASON_KEY, "row_no", F.explode(reasons).alias("reason")))


def split_quarantine(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split matches into (clean, quarantined-with-reasons) DataFrames."""
    flagged = result_quarantine(matches)
    clean = matches.join(flagged.select(*SEASON_KEY, "row_no").distinct(),
                         [*SEASON_KEY, "row_no"], "left_anti")
    return clean, flagged

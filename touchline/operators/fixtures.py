"""Team fixtures and team records: the unpivot behind every per-team total.

``team_fixtures`` turns each match into two team rows (home and away, with
for and against swapped) using ``inline`` over an array of two structs: a
generator inside the scan's code-generated stage, no UDF and no extra pass.
Totals over it are plain aggregations that Spark splits into a partial
(map-side) and a final step, so a hot team or league costs no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.results import (away_points, home_points, is_known_result,
                                         strict_points, team_result)

# Statistics a fixture needs; a match missing any of them is dropped for both teams.
FIXTURE_INPUTS = ["FTHG", "FTAG", "HS", "AS", "HST", "AST"]
# The eight per-team measures, in feature-vector order.
TOTAL_MEASURES = ["games", "points", "goals_for", "goals_against", "shots_for",
                  "shots_against", "on_target_for", "on_target_against"]


def team_fixtures(matches: DataFrame, strict: bool = True, by_league: bool = True) -> DataFrame:
    """One row per team per match with points and for/against statistics.

    Matches with a null goal or shot count are dropped for both teams. With
    ``strict`` an unknown result code on a kept match fails the job (the
    ``raise_error`` sits in the projection, so nothing is returned); without
    it such matches are left out, for callers that quarantine them.
    """
    kept = matches.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in FIXTURE_INPUTS)))
    if not strict:
        kept = kept.where(is_known_result("FTR"))

    def side(name, team, gf, ga, sf, sa, tf, ta):
        pts = strict_points("FTR", name) if strict else (
            home_points("FTR") if name == "H" else away_points("FTR"))
        return F.struct(
            F.lit(name).alias("side"), F.col(team).alias("team"), F.col("Date").alias("date"),
            pts.alias("points"), F.col(gf).alias("goals_for"), F.col(ga).alias("goals_against"),
            F.col(sf).alias("shots_for"), F.col(sa).alias("shots_against"),
            F.col(tf).alias("on_target_for"), F.col(ta).alias("on_target_against"))

    keys = ["league_id", "season", "row_no"] if by_league else []
    return kept.select(*keys, F.inline(F.array(
        side("H", "HomeTeam", "FTHG", "FTAG", "HS", "AS", "HST", "AST"),
        side("A", "AwayTeam", "FTAG", "FTHG", "AS", "HS", "AST", "HST"))))


def team_totals(fixtures: DataFrame, group: tuple[str, ...] = ("team",)) -> DataFrame:
    """Games (non-null dates) and summed points, goals, shots and shots on target."""
    sums = [F.sum(c).cast("long").alias(c) for c in TOTAL_MEASURES[1:]]
    return fixtures.groupBy(*group).agg(F.count("date").alias("games"), *sums)


def match_points(matches: DataFrame) -> DataFrame:
    """Home and away points of each match with a known result code."""
    return (matches.where(is_known_result("FTR"))
            .select("league_id", "season", "row_no", home_points("FTR").alias("home_points"),
                    away_points("FTR").alias("away_points")))


def _decided(matches: DataFrame) -> DataFrame:
    return matches.where(F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull()
                         & is_known_result("FTR"))


def league_table(matches: DataFrame) -> DataFrame:
    """Standings of every league-season.

    Counts matches with both goals and a known code, for both teams. The
    position is 1 + the number of teams ranked strictly above on (points,
    goal difference, goals for), so equal teams share it: exactly ``rank``.
    The ranking window holds one league-season's teams.
    """
    def side(name, team, gf, ga):
        res = team_result("FTR", name)
        return F.struct(F.col(team).alias("team"), res.alias("res"),
                        F.col(gf).alias("gf"), F.col(ga).alias("ga"))

    rows = _decided(matches).select("league_id", "season", F.inline(F.array(
        side("H", "HomeTeam", "FTHG", "FTAG"), side("A", "AwayTeam", "FTAG", "FTHG"))))
    won, drawn, lost = (F.sum(F.when(F.col("res") == r, 1).otherwise(0)).cast("long")
                        for r in ("W", "D", "L"))
    table = rows.groupBy("league_id", "season", "team").agg(
        F.count(F.lit(1)).alias("played"), won.alias("won"), drawn.alias("drawn"),
        lost.alias("lost"), F.sum("gf").cast("long").alias("goals_for"),
        F.sum("ga").cast("long").alias("goals_against"))
    table = (table.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
             .withColumn("points", (3 * F.col("won") + F.col("drawn")).cast("long")))
    order = Window.partitionBy("league_id", "season").orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc())
    return table.withColumn("position", F.rank().over(order).cast("int")).select(
        "league_id", "season", "team", "played", "won", "drawn", "lost", "goals_for",
        "goals_against", "goal_diff", "points", "position")


def home_away_split(matches: DataFrame) -> DataFrame:
    """Each team's home and away games, points and goals over known results."""
    rows = matches.where(is_known_result("FTR")).select(F.inline(F.array(
        F.struct(F.col("HomeTeam").alias("team"), F.lit("H").alias("side"),
                 home_points("FTR").alias("pts"), F.col("FTHG").alias("goals")),
        F.struct(F.col("AwayTeam").alias("team"), F.lit("A").alias("side"),
                 away_points("FTR").alias("pts"), F.col("FTAG").alias("goals")))))

    def on(side, c):
        return F.when(F.col("side") == side, F.col(c))

    return rows.groupBy("team").agg(
        F.count(on("H", "side")).alias("home_games"),
        F.coalesce(F.sum(on("H", "pts")), F.lit(0)).cast("long").alias("home_points"),
        F.coalesce(F.sum(on("H", "goals")), F.lit(0)).cast("long").alias("home_goals"),
        F.count(on("A", "side")).alias("away_games"),
        F.coalesce(F.sum(on("A", "pts")), F.lit(0)).cast("long").alias("away_points"),
        F.coalesce(F.sum(on("A", "goals")), F.lit(0)).cast("long").alias("away_goals"))


def head_to_head(matches: DataFrame) -> DataFrame:
    """All-time record of every unordered pair of teams that met in a league.

    ``team_a`` is the smaller name in code-point order; matches of a team
    against itself are skipped. One aggregation keyed by the pair.
    """
    played = matches.where(F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull()
                           & (F.col("HomeTeam") != F.col("AwayTeam")))
    home_is_a = F.col("HomeTeam") < F.col("AwayTeam")
    ga = F.when(home_is_a, F.col("FTHG")).otherwise(F.col("FTAG"))
    gb = F.when(home_is_a, F.col("FTAG")).otherwise(F.col("FTHG"))
    rows = played.select(
        "league_id", F.least("HomeTeam", "AwayTeam").alias("team_a"),
        F.greatest("HomeTeam", "AwayTeam").alias("team_b"), ga.alias("ga"), gb.alias("gb"))
    return rows.groupBy("league_id", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.when(F.col("ga") > F.col("gb"), 1).otherwise(0)).cast("long").alias("wins_a"),
        F.sum(F.when(F.col("ga") < F.col("gb"), 1).otherwise(0)).cast("long").alias("wins_b"),
        F.sum(F.when(F.col("ga") == F.col("gb"), 1).otherwise(0)).cast("long").alias("draws"),
        F.sum("ga").cast("long").alias("goals_a"), F.sum("gb").cast("long").alias("goals_b"))

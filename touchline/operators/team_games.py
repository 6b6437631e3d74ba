"""One team's view of each match, and the running state of each team.

A match row names two teams. ``team_games`` unpivots it into two rows, one
per side, with the team's goals for and against, its W/D/L result and points.
Within a league-season a team's games are numbered 1, 2, ... in file order
(``row_no``; the home row first when a team is named on both sides).

The running features look the state up by position. For a match in week
block ``MW`` (``j = MW - 1``) the week-block rule reads a team's state after
its game ``min(j, games)``, and its result ``n`` games back is game
``MW - n``. The leak-free rule reads the state after the team's games with a
smaller ``row_no`` instead. Both lookups are done inside one window partition
per (league, season, team): every game emits a *state* row at its own game
number and a *request* row at the position it needs, and an as-of scan
(``last(..., ignorenulls)``) hands each request the latest state at or before
it. The unpivot keeps the partitioning, so the lookup costs a sort, not a
shuffle; the only other shuffle regroups the two sides of each match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.results import result_points, team_result

TEAM_KEY = ["league_id", "season", "team"]
MATCH_KEY = ["league_id", "season", "row_no"]


def team_games(matches: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot matches into numbered team games.

    Columns: league_id, season, team, game_no, row_no, side, side_order,
    goals_for, goals_against, goal_diff (null if a count is missing), result,
    points, plus any ``extra`` match columns carried along.
    """
    carried = [F.col(c).alias(c) for c in extra]

    def side(name: str, team: str, gf: str, ga: str, order: int):
        return F.struct(F.lit(name).alias("side"), F.lit(order).alias("side_order"),
                        F.col(team).alias("team"), F.col(gf).alias("goals_for"),
                        F.col(ga).alias("goals_against"),
                        team_result("FTR", name).alias("result"))

    rows = matches.select(
        "league_id", "season", "row_no", *carried,
        F.inline(F.array(side("H", "HomeTeam", "FTHG", "FTAG", 0),
                         side("A", "AwayTeam", "FTAG", "FTHG", 1))))
    order = Window.partitionBy(*TEAM_KEY).orderBy("row_no", "side_order")
    return (rows
            .withColumn("game_no", F.row_number().over(order).cast("int"))
            .withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
            .withColumn("points", result_points("result")))


def team_game_number(matches: DataFrame) -> DataFrame:
    """Each team's games in a league-season numbered 1..n in file order."""
    return team_games(matches).select(*TEAM_KEY, "game_no", "row_no", "side")


def team_results(matches: DataFrame) -> DataFrame:
    """W/D/L for the home and the away side of every match."""
    return matches.select(*MATCH_KEY, team_result("FTR", "H").alias("home_result"),
                          team_result("FTR", "A").alias("away_result"))


def form_string(matches: DataFrame, num: int = 3) -> DataFrame:
    """A team's last ``num`` results as one string, newest first, after each game.

    Before game ``num`` the string is that game's own letter alone.
    """
    games = team_games(matches)
    order = Window.partitionBy(*TEAM_KEY).orderBy("game_no")
    letters = [F.col("result")] + [F.lag("result", k).over(order) for k in range(1, num)]
    full = F.concat(*letters)
    return games.select(*TEAM_KEY, "game_no",
                        F.when(F.col("game_no") >= num, full).otherwise(F.col("result"))
                        .alias("form"))


def team_week_matrix(matches: DataFrame) -> DataFrame:
    """Each team's season as a row: results and cumulative points per game.

    The arrays hold one element per game of one team in one league-season.
    """
    games = team_games(matches)
    order = Window.partitionBy(*TEAM_KEY).orderBy("game_no")
    running = games.withColumn("cum_points", F.sum("points").over(order).cast("int"))
    packed = running.groupBy(*TEAM_KEY).agg(
        F.array_sort(F.collect_list(F.struct("game_no", "result", "cum_points"))).alias("g"))
    return packed.select(*TEAM_KEY, F.col("g.result").alias("results"),
                         F.col("g.cum_points").alias("cum_points"))


def _state_lookup(games: DataFrame, requests: dict[str, tuple[F.Column, F.Column]], form_depth: int) -> DataFrame:
    """Hand every team game the states after the games that ``requests`` names.

    ``games`` must carry the team-game columns. A request has a name, the number of the team's game and
    how many positions past it the form lookup starts (not zero only when the
    week block runs past the team's last game). Returns one row per team game
    and request with its name as ``rule``, gd, pts and form_1..form_depth.
    """
    order = Window.partitionBy(*TEAM_KEY).orderBy("game_no")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lags = [F.col("result")] + [F.lag("result", k, "M").over(order) for k in range(1, form_depth)]
    state = F.struct(
        F.sum("goal_diff").over(upto).alias("cum_gd"),
        F.sum(F.when(F.col("goal_diff").isNull(), 1).otherwise(0)).over(upto).alias("n_null"),
        F.sum("points").over(upto).alias("cum_pts"),
        *[lag.alias(f"r{k}") for k, lag in enumerate(lags)])
    asked = [F.struct(game.cast("int").alias("ord"), offset.cast("int").alias("off")).alias(name) for name, (game, offset) in requests.items()]
    staged = games.select(*TEAM_KEY, "game_no", "row_no", "side", "match_ftr", "mw", *asked, state.alias("st"))

    def entry(ord_: F.Column, rule: F.Column, st: F.Column, off: F.Column) -> F.Column:
        known = [F.when(rule.isNotNull(), F.col(c)).alias(c) for c in ("row_no", "side", "match_ftr", "mw")]
        return F.struct(ord_.alias("ord"), rule.alias("rule"), st.alias("st"), off.alias("off"), *known)

    no_rule, no_offset = F.lit(None).cast("string"), F.lit(None).cast("int")
    no_state = F.lit(None).cast(staged.schema["st"].dataType)
    both = staged.select(*TEAM_KEY, F.inline(F.array(
        entry(F.col("game_no"), no_rule, F.col("st"), no_offset),
        *[entry(F.col(name)["ord"], F.lit(name), no_state, F.col(name)["off"]) for name in requests])))
    # States come before the requests for the same game.
    scan = (Window.partitionBy(*TEAM_KEY).orderBy("ord", F.col("rule").asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (both.withColumn("hit", F.last("st", ignorenulls=True).over(scan))
             .where(F.col("rule").isNotNull()))
    none = F.col("ord") < 1
    gd = (F.when(none, F.lit(0).cast("long"))
          .when(F.col("hit.n_null") > 0, F.lit(None).cast("long"))
          .otherwise(F.col("hit.cum_gd")))
    pts = F.when(none, F.lit(0).cast("long")).otherwise(F.col("hit.cum_pts"))
    forms = []
    for n in range(1, form_depth + 1):
        back = F.lit(n - 1) - F.col("off")
        pick = F.lit("M")
        for k in range(form_depth):
            pick = F.when(back == k, F.col(f"hit.r{k}")).otherwise(pick)
        forms.append(F.when(none | (back < 0), F.lit("M")).otherwise(pick).alias(f"form_{n}"))
    return found.select("league_id", "season", "row_no", "side", "rule", "match_ftr", "mw",
                        gd.alias("gd"), pts.cast("long").alias("pts"), *forms)


def running_states(matches: DataFrame, rules: list[str], form_depth: int = 3) -> DataFrame:
    """Running goal difference, points and form of both sides of every match, under several rules at once.

    ``matches`` must carry ``mw`` (see ``with_week_block``). A rule is
    ``"week_block"`` (state after the team's first ``MW - 1`` games in file
    order, possibly stale or even including this match after a postponement)
    or ``"leak_free"`` (state after the team's games with a smaller row_no).

    Returns one row per match: league_id, season, row_no, mw, FTR and for each
    rule a struct of its name with HTGD, ATGD, HTP, ATP, HM1, AM1, ..., HM<d>, AM<d>.
    All rules are answered by the same scan over each team's games.
    """
    games = team_games(matches.withColumn("match_ftr", F.col("FTR")), extra=("mw", "match_ftr"))
    whole = Window.partitionBy(*TEAM_KEY)
    before = (Window.partitionBy(*TEAM_KEY).orderBy("row_no")
              .rangeBetween(Window.unboundedPreceding, -1))
    games = (games.withColumn("cnt", F.count(F.lit(1)).over(whole).cast("int"))
             .withColumn("earlier", F.count(F.lit(1)).over(before).cast("int")))
    j = F.col("mw") - 1
    known = {"week_block": (F.least(j, F.col("cnt")), j - F.least(j, F.col("cnt"))), "leak_free": (F.col("earlier"), F.lit(0))}
    for rule in rules:
        if rule not in known:
            raise ValueError(f"unknown alignment rule: {rule}")
    looked = _state_lookup(games, {rule: known[rule] for rule in rules}, form_depth)
    sides = looked.select("league_id", "season", "row_no", "side", "rule", "match_ftr", "mw",
                          F.struct("gd", "pts", *[f"form_{n}" for n in range(1, form_depth + 1)])
                          .alias("s"))
    grouped = sides.groupBy(*MATCH_KEY).agg(
        *[F.max(F.when((F.col("side") == side) & (F.col("rule") == rule), F.col("s"))).alias(f"{side}_{rule}")
          for rule in rules for side in "HA"],
        F.max("match_ftr").alias("FTR"), F.max("mw").alias("mw"))

    def features(rule: str) -> F.Column:
        home, away = F.col(f"H_{rule}"), F.col(f"A_{rule}")
        forms = [side[f"form_{n}"].alias(f"{name}{n}") for n in range(1, form_depth + 1) for side, name in ((home, "HM"), (away, "AM"))]
        return F.struct(home["gd"].alias("HTGD"), away["gd"].alias("ATGD"), home["pts"].alias("HTP"), away["pts"].alias("ATP"), *forms)

    return grouped.select(*MATCH_KEY, "mw", "FTR", *[features(rule).alias(rule) for rule in rules])


def running_state(matches: DataFrame, rule: str = "week_block", form_depth: int = 3) -> DataFrame:
    """``running_states`` under one rule, with the features as columns."""
    return running_states(matches, [rule], form_depth).select(*MATCH_KEY, "mw", "FTR", f"{rule}.*")

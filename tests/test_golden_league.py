"""Running features, team totals and baselines on a hand-checked 4-team league."""

from fixtures import GOLDEN_MATCHES, leagues_df, matches_df, postponed
from pyspark.sql import functions as F

from touchline.operators import fixtures as fx
from touchline.operators import seasons as ss
from touchline.operators.team_games import running_state, team_game_number
from touchline.sources.tables import with_week_block

# Expected state before division by MW: HTGD, ATGD, HTP, ATP, home form, away form.
GOLDEN_STATE = [
    (0, 0, 0, 0, "MMM", "MMM"), (0, 0, 0, 0, "MMM", "MMM"), (2, 0, 3, 1, "WMM", "DMM"),
    (-2, 0, 0, 1, "LMM", "DMM"), (-2, 1, 1, 3, "LDM", "LWM"), (0, 1, 3, 4, "WLM", "WDM"),
    (0, 1, 4, 4, "DWL", "DLW"), (-2, 1, 2, 5, "DLD", "DWD"), (4, 2, 8, 7, "WDW", "WDL"),
    (-5, -1, 2, 4, "LDL", "LDW"), (1, -6, 7, 2, "LWD", "LLD"), (5, 0, 11, 7, "WWD", "WLD"),
]


def _state(spark, matches, rule="week_block"):
    df = with_week_block(matches_df(spark, matches), leagues_df(spark))
    rows = running_state(df, rule=rule).orderBy("row_no").collect()
    return [(r.HTGD, r.ATGD, r.HTP, r.ATP, r.HM1 + r.HM2 + r.HM3, r.AM1 + r.AM2 + r.AM3)
            for r in rows]


def test_week_block_state_matches_hand_computed_table(spark):
    assert _state(spark, GOLDEN_MATCHES) == GOLDEN_STATE


def test_leak_free_equals_week_block_on_a_tidy_schedule(spark):
    assert _state(spark, GOLDEN_MATCHES, "leak_free") == GOLDEN_STATE


def test_postponed_match_leaks_its_own_result_under_week_block(spark):
    moved = postponed(GOLDEN_MATCHES)
    week = _state(spark, moved)
    free = _state(spark, moved, "leak_free")
    # B-D is now row 2, in week 2, and is D's first game.
    assert week[2][1] == -2 and week[2][5][0] == "L"
    assert free[2][1] == 0 and free[2][5][0] == "M"


def test_team_totals(spark):
    totals = fx.team_totals(fx.team_fixtures(matches_df(spark, GOLDEN_MATCHES)))
    got = {r.team: tuple(r)[1:] for r in totals.collect()}
    assert got == {
        "A": (6, 10, 10, 5, 50, 40, 19, 14), "B": (6, 10, 8, 7, 46, 44, 17, 16),
        "C": (6, 11, 7, 3, 44, 36, 16, 12), "D": (6, 2, 5, 15, 40, 60, 14, 24),
    }


def test_baselines(spark):
    complete = ss.complete_seasons(matches_df(spark, GOLDEN_MATCHES), leagues_df(spark))
    home = ss.win_baseline(complete, "H").first()
    away = ss.win_baseline(complete, "A").first()
    assert home.matches == 12 and abs(home.accuracy - 4 / 12) < 1e-12
    assert abs(away.accuracy - 5 / 12) < 1e-12


def test_game_numbers_run_without_gaps(spark):
    games = team_game_number(matches_df(spark, GOLDEN_MATCHES))
    per_team = games.groupBy("team").agg(F.count("*").alias("n"), F.max("game_no").alias("m"))
    assert all(r.n == r.m == 6 for r in per_team.collect())


def test_team_on_both_sides_gets_two_numbered_games(spark):
    odd = [("A", "A", 1, 0, "H"), ("A", "B", 0, 0, "D")]  # made-up defective rows
    rows = team_game_number(matches_df(spark, odd)).where("team = 'A'").orderBy("game_no").collect()
    assert [(r.game_no, r.row_no, r.side) for r in rows] == [(1, 0, "H"), (2, 0, "A"), (3, 1, "H")]


def test_null_goals_make_later_goal_differences_null(spark):
    matches = [("A", "B", None, None, None), ("C", "D", 1, 0, "H"),
               ("A", "C", 1, 0, "H"), ("B", "D", 0, 0, "D")]
    rows = _state(spark, matches + GOLDEN_MATCHES[4:])
    assert rows[2][0] is None and rows[3][0] is None
    assert rows[2][1] == 1 and rows[3][1] == -1

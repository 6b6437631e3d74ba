"""Delivery audits, season backtests and forecasts against plain versions."""

import tempfile

import numpy as np
import pytest
from fixtures import  match_rows, MATCH_SCHEMA

from touchline.operators import deliveries
from touchline.operators.preprocess import design_matrix
from touchline.plans import reports

FEATURES = ("league_id bigint, season string, row_no int, label int, HTGD double, ATGD double, HTP double, ATP double, "
            "HM1 string, AM1 string, HM2 string, AM2 string, HM3 string, AM3 string")


def _features(seasons, n=80, seed=1):
    """Made-up match features; the last season holds form values that no earlier one has."""
    rng = np.random.default_rng(seed)
    rows = []
    for season in seasons:
        letters = ["W", "D", "L"] + (["M"] if season == seasons[-1] else [])
        for i in range(n):
            x = rng.normal(size=4) * [1, 2, 1, 0] + [0, 1, 5, 3]
            rows.append((1, season, i, int(x[0] - x[1] + rng.normal() > -1), *map(float, x), *map(str, rng.choice(letters, 6))))
    return rows


def test_forecast_covers_every_open_pairing_of_the_feed(spark, data_root):
    base = str(data_root / "sf0.001")
    got = reports.predict_remaining_matches(spark, base).collect()
    current = reports.current_matches(spark, base).where("season = '2026'").collect()
    played, teams = set(), {}
    for r in current:
        home, away = (name.strip().lower() for name in (r.HomeTeam, r.AwayTeam))
        played.add((r.league_id, home, away))
        teams.setdefault(r.league_id, set()).update((home, away))
    want = {(league, h, a) for league, names in teams.items() for h in names for a in names if h != a} - played
    assert len(got) == len(want) and {(r.league_id, r.home.strip().lower(), r.away.strip().lower()) for r in got} == want
    assert all(0 < r.home_win_prob < 1 for r in got)


def test_replays_and_repeated_matches_are_no_changes(spark):
    first = match_rows([("A", "B", 1, 0, "H"), ("C", "D", 1, 1, "D"), ("A", "C", 2, 2, "D")], file_id=1)
    second = match_rows([("A ", "b", 1, 0, "H"), ("C", "D", 0, 0, "D"), ("C", "D", 1, 2, "A"), ("D", "A", None, None, None)], file_id=2)
    records = spark.createDataFrame(first + first + second, MATCH_SCHEMA).drop("league_id", "season")
    files = spark.createDataFrame([(1, 7, "2000-01_T1.csv", "feed", "2001-01-01"), (2, 7, "2000-01_T1.csv", "feed", "2001-01-01"),
                                   (3, 7, "2000-01_T1.csv", "feed", "2001-02-01"), (4, 7, "2000-01_T1.csv", "csv", "2001-01-15")],
                                  "file_id bigint, league_id bigint, file_name string, kind string, delivered_at string")
    got = {(r.file_id, r.home, r.away): tuple(r[3:]) for r in deliveries.delivery_changes(records, files).collect()}
    assert got == {
        (2, "c", "d"): (1, "changed", ["AS", "AST", "FTAG", "FTR"], 1, 2),
        (2, "a", "c"): (1, "removed", [], 2, None), (2, "d", "a"): (1, "added", [], None, 3),
        # The third file is empty.
        (3, "a", "b"): (2, "removed", [], 0, None), (3, "c", "d"): (2, "removed", [], 2, None), (3, "d", "a"): (2, "removed", [], 3, None)}

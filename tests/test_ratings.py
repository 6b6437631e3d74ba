"""Team ratings against a plain recursion."""

import random

import pytest

from touchline.operators.ratings import team_ratings


def test_ratings_follow_results_in_file_order(spark):
    draw = random.Random(4)
    rows = [(league, season, i, *draw.sample("ABCDE", 2), draw.choice(["H", "D", "A", "?", None]))
            for league in (1, 2) for season in ("2000", "2001") for i in range(60)] + [(1, "2000", 60, "A", "A", "H")]
    matches = spark.createDataFrame(rows, "league_id bigint, season string, row_no int, HomeTeam string, AwayTeam string, FTR string")
    ratings, want = {}, {}
    for league, season, i, home, away, result in rows:
        own = ratings.setdefault((league, season), dict.fromkeys("ABCDE", 1500.0))
        h, a = own[home], own[away]
        moved = 0 if home == away else 20 * ({"H": 1, "A": 0}.get(result, 0.5) - 1 / (1 + 10 ** ((a - h) / 400)))
        own[home], own[away] = own[home] + moved, own[away] - moved
        want[league, season, i] = (h, a, h + moved, a - moved)
    got = {(r.league_id, r.season, r.row_no): r[5:] for r in team_ratings(matches.repartition(6)).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(v) for k, v in want.items())
    assert all(sum(own.values()) == pytest.approx(7500) for own in ratings.values())
    assert team_ratings(matches.limit(0)).isEmpty()

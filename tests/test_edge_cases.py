"""Edge cases of reading, scaling, correlation, splitting and scoring."""


import numpy as np
import pytest
from fixtures import GOLDEN_MATCHES, leagues_df, matches_df
from pyspark.sql import functions as F
from touchline.functions.results import home_win_label, team_result
from touchline.operators import fixtures as fx
from touchline.operators import preprocess as pp
from touchline.operators import seasons as ss

FILES_SCHEMA = "file_id bigint, league_id bigint, file_name string, kind string, delivered_at timestamp, header string"


def _lines(spark, files):
    rows = [(fid, i, line) for fid, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, line string")


def _files(spark, ids, league_id=1):
    from datetime import datetime
    rows = [(fid, league_id, f"2001-02_T{n}.csv", "csv", datetime(2010, 1, 1 + n), None)
            for n, fid in enumerate(ids)]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_season_length_filter(spark):
    leagues = leagues_df(spark)
    for n, keep in ((11, False), (12, True), (13, False)):
        matches = (GOLDEN_MATCHES * 2)[:n]
        rows = ss.complete_seasons(matches_df(spark, matches), leagues).count()
        assert (rows == n) == keep and (rows == 0) == (not keep)


def test_unknown_result_code(spark):
    bad = matches_df(spark, [("A", "B", 1, 0, "X")])  # made-up bad code
    with pytest.raises(Exception, match="unknown result code"):
        fx.team_fixtures(bad).collect()
    row = bad.select(team_result("FTR", "H").alias("r"), home_win_label("FTR").alias("y")).first()
    assert (row.r, row.y) == ("D", 0)


def test_null_shots_drop_the_match_for_both_teams(spark):
    df = matches_df(spark, GOLDEN_MATCHES[:2]).withColumn(
        "HST", F.when(F.col("row_no") == 0, F.lit(None)).otherwise(F.col("HST")))
    assert {r.team for r in fx.team_fixtures(df).collect()} == {"C", "D"}


def test_null_date_counts_in_sums_not_games(spark):
    df = matches_df(spark, GOLDEN_MATCHES[:1]).withColumn("Date", F.lit(None).cast("string"))
    a = fx.team_totals(fx.team_fixtures(df)).where("team = 'A'").first()
    assert (a.games, a.points, a.goals_for) == (0, 3, 2)


def test_unknown_team_has_zero_home_goals(spark):
    row = ss.team_home_goals(matches_df(spark, GOLDEN_MATCHES), leagues_df(spark), "T1", "2000",
                             "Nobody").collect()
    assert [r.home_goals for r in row] == [0]


def test_scalers_on_a_small_column(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 1, 2])], "k int, x double")
    mm = [r.s for r in pp.minmax_column(df, "x", "s").orderBy("k").collect()]
    assert mm == [0.0, 0.5, 1.0]
    z = pp.fit_zscore(df, ["x"]).transform(df).orderBy("k").collect()
    assert [round(r.x, 6) for r in z] == [-1.224745, 0.0, 1.224745]
    const = spark.createDataFrame([(0, 3.0), (1, 3.0)], "k int, x double")
    assert [r.s for r in pp.minmax_column(const, "x", "s").collect()] == [None, None]
    assert [r.x for r in pp.fit_zscore(const, ["x"]).transform(const).collect()] == [0.0, 0.0]


def test_split_quotas():
    assert pp.test_quotas({0: 7590, 1: 6060}, 0.3) == {0: 2277, 1: 1818}


def test_split_is_exact_disjoint_and_independent_of_partitioning(spark, monkeypatch):
    rows = [(1, "2000", i, int(i % 5 < 2)) for i in range(1000)]
    df = spark.createDataFrame(rows, "league_id bigint, season string, row_no int, label int")
    a = {(r.row_no, r.split) for r in pp.stratified_split(df).collect()}
    # Narrow the boundary digit by digit until a handful of rows is left.
    monkeypatch.setattr(pp, "COUNTED_DIGITS", 1)
    monkeypatch.setattr(pp, "RANKED_ROWS", 2)
    b = {(r.row_no, r.split) for r in pp.stratified_split(df.repartition(7)).collect()}
    assert a == b and len(a) == 1000
    test = [n for n, s in a if s == "test"]
    assert len(test) == 300 and sum(1 for n in test if n % 5 < 2) == 120


def test_date_parsing_pivot(spark):
    from touchline.functions.results import parse_match_date
    df = spark.createDataFrame([("01/02/49",), ("01/02/50",), ("31/12/2019",), ("31/02/2019",),
                                ("junk",)], "Date string")
    got = [str(r.d) if r.d else None for r in df.select(parse_match_date("Date").alias("d")).collect()]
    assert got == ["2049-02-01", "1950-02-01", "2019-12-31", None, None]


def test_league_table_positions_share_ties(spark):
    matches = [("A", "B", 1, 1, "D"), ("C", "D", 2, 0, "H")]
    table = {r.team: r.position for r in fx.league_table(matches_df(spark, matches)).collect()}
    assert table == {"C": 1, "A": 2, "B": 2, "D": 4}


def test_late_results_ignore_the_session_time_zone(spark):
    from datetime import datetime, timezone
    df = matches_df(spark, GOLDEN_MATCHES[:1], date="01/08/00").withColumn(
        "ingested_at", F.lit(datetime(2000, 8, 9, 0, 30, tzinfo=timezone.utc)))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            rows = ss.late_results(df).collect()
            assert [r.delay_days for r in rows] == [8]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_first_and_last_rows_of_a_season(spark):
    df = matches_df(spark, GOLDEN_MATCHES)
    last = sorted(r.row_no for r in ss.latest_results(df, n=3).collect())
    first = sorted(r.row_no for r in ss.latest_results(df, n=3, newest=False).collect())
    assert last == [9, 10, 11] and first == [0, 1, 2]

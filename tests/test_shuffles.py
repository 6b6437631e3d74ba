"""How rows are dealt to tasks: once by league-season, in partitions of bounded size."""

import re

import pytest
from fixtures import GOLDEN_MATCHES, leagues_df, matches_df
from pyspark.sql import functions as F

from touchline.operators.features import alignment_differences, match_features
from touchline.sources import tables


@pytest.fixture
def current(spark):
    """Current matches of a made-up league, from records of one delivered file."""
    records = matches_df(spark, GOLDEN_MATCHES).drop("league_id", "season")
    files = spark.createDataFrame([(10, 1, "2000-01_T1.csv", "feed", "2001-01-01")],
                                  "file_id long, league_id long, file_name string, kind string, delivered_at string")
    return tables.current_matches(records.unionByName(records), files, tables.RESULT_COLUMNS)


@pytest.mark.parametrize("job", [match_features, alignment_differences])
def test_features_deal_matches_once(spark, current, job):
    found = job(current, F.broadcast(leagues_df(spark)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\([^)]*\b(team|row_no)#", plan)
    assert found.count() == (6 if job is match_features else 1)


def test_partitions_grow_in_number(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_TOGETHER", 5)
    matches = matches_df(spark, GOLDEN_MATCHES)
    assert tables.dealt_by_season(matches, matches.count()).rdd.getNumPartitions() == 3

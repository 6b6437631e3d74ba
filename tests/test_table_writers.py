"""Batch writers: idempotent reruns and per-season upserts."""

import os
import tempfile

import pytest
from compare import spark_rows
from touchline.plans import tables
from touchline.sources import season_store
from touchline.sources.season_store import write_seasons
from touchline.sources.tables import load_current_matches, read_table


def _read(spark, path, like):
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def test_current_matches_rerun_and_upsert(spark, data_root):
    base = str(data_root / "sf0.001")
    path = tempfile.mkdtemp(prefix="touchline-write-") + "/current"
    want = load_current_matches(spark, base)
    tables.write_current_matches(spark, base, path)
    first = spark_rows(_read(spark, path, want))
    assert first == spark_rows(want)
    tables.write_current_matches(spark, base, path)
    assert spark_rows(_read(spark, path, want)) == first
    files = read_table(spark, base, "season_files")
    newest = files.orderBy(files.delivered_at.desc()).limit(1)
    touched = tables.seasons_delivered_since(
        files, newest.first().delivered_at.replace(microsecond=0).isoformat(" ")).count()
    seasons = tables.seasons_delivered_since(files, "1900-01-01")
    tables.write_current_matches(spark, base, path, seasons=seasons)
    assert spark_rows(_read(spark, path, want)) == first
    assert touched <= seasons.count()


def test_cleared_seasons_leave_no_rows(spark):
    path = tempfile.mkdtemp(prefix="touchline-write-") + "/table"
    rows = spark.createDataFrame([(1, "2001", 0), (1, "2002", 1), (2, "2001", 2)], "league_id long, season string, row_no int")
    write_seasons(rows, path)
    gone = spark.createDataFrame([(1, "2001"), (2, "2001")], "league_id long, season string")
    write_seasons(rows.where("season = '2001' and league_id = 2"), path, gone)
    assert spark_rows(_read(spark, path, rows)) == spark_rows(rows.where("row_no > 0"))
    write_seasons(rows.limit(0), path, gone)
    assert spark_rows(_read(spark, path, rows)) == spark_rows(rows.where("row_no = 1"))
    write_seasons(rows.where("row_no = 2"), path)
    assert spark_rows(_read(spark, path, rows)) == spark_rows(rows.where("row_no = 2"))


def test_a_stop_while_folders_are_replaced_loses_no_season(spark, monkeypatch):
    rows = spark.range(60).selectExpr("id as league_id", "'2001' as season", "cast(id as int) as row_no")
    path = tempfile.mkdtemp(prefix="touchline-write-") + "/t"
    write_seasons(rows, path)
    move_in = season_store._move_in

    def stopped(new, at, touched):
        """Empties every touched folder, as if the job had stopped before the new files were in place."""
        move_in(new.limit(0), at, touched)
        raise KeyboardInterrupt

    monkeypatch.setattr(season_store, "_move_in", stopped)
    some = rows.where("league_id < 20")
    with pytest.raises(KeyboardInterrupt):
        write_seasons(some.selectExpr("league_id", "season", "row_no + 100 as row_no"), path, some)
    assert _read(spark, path, rows).count() < 60
    monkeypatch.setattr(season_store, "_move_in", move_in)
    write_seasons(rows.limit(0), path, rows.where("league_id = 59"))
    assert sorted(r.row_no for r in _read(spark, path, rows).collect()) == [*range(20, 59), *range(100, 120)]


def test_first_seasons_are_written_in_place_and_copies_once(spark):
    path = tempfile.mkdtemp(prefix="touchline-write-") + "/t"
    rows = spark.range(60).selectExpr("id as league_id", "'2001' as season", "cast(id as int) as row_no")
    write_seasons(rows.unionByName(rows), path, rows.where("league_id < 50"), repeated=120)
    assert "_replacement" not in os.listdir(path)
    assert sorted(r.row_no for r in _read(spark, path, rows).collect()) == [*range(50)]
    later = rows.where("league_id >= 40").selectExpr("league_id", "season", "row_no + 100 as row_no")
    write_seasons(later.unionByName(later), path, later, repeated=40)
    assert sorted(r.row_no for r in _read(spark, path, rows).collect()) == [*range(40), *range(140, 160)]

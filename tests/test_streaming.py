"""The streaming curation survives restarts and replays and ends equal to the batch job."""

import tempfile

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from compare import spark_rows
from fixtures import GOLDEN_MATCHES, matches_df
from touchline.plans.streams import (curation_stream, stream_quarantine, stream_team_totals,
                                     team_totals_from_partials)
from touchline.operators import fixtures as fx
from touchline.sources.season_store import read_or_empty
from touchline.sources.tables import load_current_matches, read_table


def _land_in_order(spark, base, folder, parts=3):
    """Write match_results as ``parts`` files in ingested_at order."""
    records = read_table(spark, str(base), "match_results")
    order = Window.orderBy("ingested_at", "file_id", "row_no")
    ordered = records.withColumn("_part", F.ntile(parts).over(order))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/landing_{p}"
        ordered.where(F.col("_part") == p).drop("_part").write.parquet(path)
        paths.append(path)
    return paths


def test_stream_restarts_and_matches_batch_curation(spark, data_root):
    base = data_root / "sf0.001"
    work = tempfile.mkdtemp(prefix="touchline-stream-")
    landed = _land_in_order(spark, base, work)
    source = f"{work}/incoming"
    store, progress = f"{work}/tables", f"{work}/progress"

    def stream():
        return curation_stream(spark, str(base), store=store, checkpoint=progress,
                               source_dir=source, files_per_batch=1)

    # First run sees one landed file, then stops.
    spark.read.parquet(landed[0]).coalesce(1).write.mode("append").parquet(source)
    stream().run_to_end()
    # Two more files land; a restarted stream resumes from its checkpoint.
    for path in landed[1:]:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(source)
    s = stream()
    s.run_to_end()

    want = load_current_matches(spark, str(base))
    cols = want.columns
    assert spark_rows(s.read("current").select(*cols)) == spark_rows(want)

    # Replaying a batch changes nothing.
    s.merge_batch(spark.read.parquet(landed[1]), 99)
    assert spark_rows(s.read("current").select(*cols)) == spark_rows(want)

    table = s.read("standings").select("league_id", "season", "team", "points", "position")
    batch_table = fx.league_table(want).select("league_id", "season", "team", "points", "position")
    assert spark_rows(table) == spark_rows(batch_table)

    totals = team_totals_from_partials(s.read("team_totals"))
    batch_totals = fx.team_totals(fx.team_fixtures(want, strict=False)).select(
        "team", "games", "points", "goals_for", "goals_against")
    assert spark_rows(totals) == spark_rows(batch_totals)

    aside = s.read("quarantine").select("league_id", "season", "row_no", "reason").collect()
    faults = {}
    for r in want.collect():
        if any(r[c] is None for c in ("FTHG", "FTAG", "HS", "AS", "HST", "AST")):
            faults[r.league_id, r.season, r.row_no, "missing_value"] = 1
        if r.FTR not in ("H", "D", "A"):
            faults[r.league_id, r.season, r.row_no, "bad_result"] = 1
    assert len(aside) == len(faults) > 0 and {tuple(r) for r in aside} == faults.keys()


def _feed(spark, base, folder, files=None):
    """A feed folder whose match_results is a directory of part files, as Spark writes it."""
    for name in ("leagues", "season_files", "match_results"):
        rows = files if name == "season_files" and files is not None else read_table(spark, str(base), name)
        rows.repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_directory_table_streams_like_the_batch_job(spark, data_root):
    folder = _feed(spark, data_root / "sf0.001", tempfile.mkdtemp(prefix="touchline-feed-"))
    stream = curation_stream(spark, folder, reports=())
    stream.run_to_end()
    want = load_current_matches(spark, folder)
    assert spark_rows(stream.read("current").select(*want.columns)) == spark_rows(want)


@pytest.mark.parametrize("job, want", [
    (stream_team_totals, [("A", 6), ("B", 6), ("C", 6), ("D", 6)]),
    (stream_quarantine, [(12, "bad_result")])])
def test_a_stream_stores_only_what_its_report_reads(spark, tmp_path, job, want):
    # The match with the unknown result code is made up for the test.
    matches_df(spark, [*GOLDEN_MATCHES, ("A", "C", 1, 1, "X")]).drop("league_id", "season").write.parquet(f"{tmp_path}/match_results.parquet")
    spark.createDataFrame([(10, 1, "2000-01_T1.csv", "feed", "2001-01-01")],
                          "file_id long, league_id long, file_name string, kind string, delivered_at string"
                          ).write.parquet(f"{tmp_path}/season_files.parquet")
    found = job(spark, str(tmp_path))
    store = next(f for f in found.inputFiles() if "/current/" in f).split("/current/")[0]
    kept = set(spark.read.parquet(f"{store}/current").columns)
    assert "FTR" in kept and not kept & {"Referee", "HTHG", "HF", "ingested_at"}
    columns = ("team", "games") if job is stream_team_totals else ("row_no", "reason")
    assert sorted(tuple(r) for r in found.select(*columns).collect()) == want


@pytest.mark.parametrize("lost", ["waiting", "waiting_next"])
def test_records_wait_until_their_file_is_catalogued(spark, data_root, lost):
    base = data_root / "sf0.001"
    files = read_table(spark, str(base), "season_files")
    folder = _feed(spark, base, tempfile.mkdtemp(prefix="touchline-feed-"), files.where("file_id % 2 = 0"))
    stream = curation_stream(spark, folder, reports=())
    stream.run_to_end()
    assert stream.read("current").where("file_id % 2 = 1").isEmpty()
    # As if the stream had stopped while it replaced one copy of the waiting records.
    spark.createDataFrame([], stream.record_schema).write.mode("overwrite").parquet(f"{stream.store}/{lost}")
    stream.season_files = lambda: files
    stream.run_to_end()
    want = load_current_matches(spark, str(base))
    assert spark_rows(stream.read("current").select(*want.columns)) == spark_rows(want)


def test_failed_read_of_a_stored_table_is_not_an_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="touchline-broken-")
    with open(f"{folder}/part-0.parquet", "w") as file:
        file.write("not a Parquet file")
    assert read_or_empty(spark, f"{folder}/missing", StructType().add("a", "long")).isEmpty()
    with pytest.raises(Exception, match="(?i)parquet"):
        read_or_empty(spark, folder, StructType().add("a", "long")).collect()

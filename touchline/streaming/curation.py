"""Structured Streaming ingest of match records into curated tables.

Match records arrive as a stream of Parquet files. Each micro-batch is
merged into a curated current-match table stored as Parquet, and the derived
tables (standings, per-season team totals, quarantined records) are refreshed
for the league-seasons that the batch touched, and only for those. Records
whose file isn't in the catalogue yet wait in a table of their own.

Merging a batch into a league-season keeps exactly the rows of that
league-season's latest feed delivery, as the ``season_files`` catalogue
names it at the time of the batch: rows of a superseded delivery are
retracted when the later one lands, and replayed records (exact copies)
collapse into one. The merge is deterministic and idempotent, so a
batch that is replayed after a failure (Spark re-runs the last uncommitted
batch from its checkpoint) produces the same partitions again: no loss and
no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from touchline.functions.results import is_known_result, season_label
from touchline.operators import fixtures as fx
from touchline.operators.fixtures import FIXTURE_INPUTS
from touchline.session import stored
from touchline.sources.season_store import finish_replacement, read_or_empty, write_seasons
from touchline.sources.tables import CURRENT_COLUMNS, latest_feed_files

PARTITION = ["league_id", "season"]
#: Both copies of the table of waiting records.
WAITING = ("waiting_next", "waiting")

# A derived table: a name and a function from the affected league-seasons'
# current rows to rows partitioned by (league_id, season).
Derived = tuple[str, Callable[[DataFrame], DataFrame]]


def standings_partials(current: DataFrame) -> DataFrame:
    """Standings rows of the given league-seasons."""
    return fx.league_table(current).select(
        "league_id", "season", "team", "played", "points", "goal_diff", "position")


def team_total_partials(current: DataFrame) -> DataFrame:
    """Per league-season team totals over fixtures with a known result code."""
    fixtures = fx.team_fixtures(current, strict=False)
    return fx.team_totals(fixtures, group=("league_id", "season", "team"))


def set_aside_records(current: DataFrame) -> DataFrame:
    """Records that the totals leave out, a row for each reason: missing goals or shots, or an unknown result code."""
    missing = F.expr(" OR ".join(f"`{c}` IS NULL" for c in FIXTURE_INPUTS))
    unknown = ~F.coalesce(is_known_result("FTR"), F.lit(False))
    reasons = F.array_compact(F.array(F.when(missing, "missing_value"), F.when(unknown, "bad_result")))
    return current.select("league_id", "season", "row_no", F.explode(reasons).alias("reason"), "file_id", "HomeTeam", "AwayTeam", "FTR")


@dataclass
class CurationStream:
    """A stream of match-record files merged into a curated table.

    ``store`` is the folder of the curated tables (``current`` plus one
    sub-folder per derived table); ``checkpoint`` holds the stream's progress.
    Both must sit on storage every executor and the driver share.

    Only the columns of ``record_schema`` are read and stored, so it may leave out
    match columns that no derived table needs. It stays the same for a given store.
    """

    spark: SparkSession
    source_dir: str
    season_files: Callable[[], DataFrame]
    store: str
    checkpoint: str
    record_schema: StructType
    derived: list[Derived] = field(default_factory=list)
    files_per_batch: int | None = None

    def _path(self, name: str) -> str:
        return f"{self.store.rstrip('/')}/{name}"

    def _columns(self) -> list[str]:
        """Columns of the curated table."""
        return [c for c in CURRENT_COLUMNS if c in PARTITION or c in self.record_schema.names]

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch; safe to run again for the same batch."""
        files = self.season_files()
        latest = latest_feed_files(files)
        waiting = self._waiting()
        arrived = batch.select(*waiting.columns).unionByName(waiting)
        feed = files.where(F.col("kind") == "feed").select("file_id", "league_id", season_label("file_name").alias("season"))
        counts = stored(arrived.groupBy("file_id").count(), "arrived-files")
        affected = stored(counts.join(feed, "file_id").select(*PARTITION).distinct(), "affected-seasons")
        finish_replacement(self.spark, self._path("current"))
        existing = read_or_empty(self.spark, self._path("current"), self.current_schema()).join(affected, PARTITION, "left_semi")
        # Rows of superseded deliveries go before anything is shuffled.
        merged = (existing.join(latest, [*PARTITION, "file_id"], "left_semi").select(*self._columns())
                  .unionByName(arrived.join(latest, "file_id").select(*self._columns())))
        size = existing.count() + (counts.agg(F.sum("count")).first()[0] or 0)
        write_seasons(merged, self._path("current"), affected, repeated=size)
        # The reports read back only the columns they need. If one fails, the batch is merged again, with the same result.
        current = read_or_empty(self.spark, self._path("current"), merged.schema).join(affected, PARTITION, "left_semi")
        for name, build in self.derived:
            write_seasons(build(current), self._path(name), affected)
        # Last, so that a batch that fails before finds its waiting records again.
        # One copy after the other, so that a stop at any point leaves a whole one.
        unlisted = counts.join(files, "file_id", "left_anti")
        left = stored(arrived.join(unlisted, "file_id", "left_semi").select(*waiting.columns).distinct(), "left-waiting")
        for name in WAITING:
            left.write.mode("overwrite").parquet(self._path(name))

    def _waiting(self) -> DataFrame:
        """Records whose file isn't catalogued yet. After a stop one copy may hold more; merging a record twice changes nothing."""
        first, second = (read_or_empty(self.spark, self._path(name), self.record_schema) for name in WAITING)
        return first.unionByName(second)

    def schema_of(self, name: str) -> StructType:
        """Declared schema of a curated table (partition column types kept)."""
        empty = self.spark.createDataFrame([], self.current_schema())
        if name == "current":
            return empty.schema
        build = dict(self.derived)[name]
        return build(empty).schema

    def current_schema(self) -> StructType:
        files = self.season_files()
        catalog = files.select("file_id", "league_id", season_label("file_name").alias("season"))
        empty = self.spark.createDataFrame([], self.record_schema)
        return empty.join(catalog, "file_id").select(*self._columns()).schema

    def start(self, available_now: bool = True) -> StreamingQuery:
        reader = self.spark.readStream.schema(self.record_schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        stream = reader.parquet(self.source_dir)
        writer = (stream.writeStream.foreachBatch(self.merge_batch)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="10 seconds")
        return writer.start()

    def run_to_end(self) -> None:
        """Process everything available, then stop."""
        query = self.start(available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        # Records whose file was catalogued meanwhile don't wait for the next batch.
        if not self._waiting().join(self.season_files(), "file_id", "left_semi").isEmpty():
            self.merge_batch(self.spark.createDataFrame([], self.record_schema), -1)

    def read(self, name: str = "current") -> DataFrame:
        """A curated table as of now.

        A league-season whose latest delivery has brought no rows yet still
        holds the rows of the delivery it replaces; reads hide them by keeping
        only league-seasons whose stored file is the latest one.
        """
        current = read_curated(self.spark, self.store, "current", self.schema_of("current"))
        latest = latest_feed_files(self.season_files())
        live = current.join(latest, ["league_id", "season", "file_id"], "left_semi")
        if name == "current":
            return live
        table = read_curated(self.spark, self.store, name, self.schema_of(name))
        return table.join(live.select(*PARTITION).distinct(), PARTITION, "left_semi")


def read_curated(spark: SparkSession, store: str, name: str, schema: StructType) -> DataFrame:
    """Read one curated table with its declared schema (partition types kept)."""
    return read_or_empty(spark, f"{store.rstrip('/')}/{name}", schema)

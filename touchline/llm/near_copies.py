"""Near-duplicate texts: fast similarity sketches, banding and exact confirmation.

A text's set holds its distinct runs of words. The sketch has a fixed number of
coordinates that are filled in rounds: each round throws every set element into
a hashed bin, and a bin keeps its smallest value of the earliest round. The last
rounds throw all elements into one given bin each, so every coordinate fills for any
set, while large sets are done after one or two rounds. Equal coordinates estimate the
similarity as closely as as many independent permutations would.

Texts with equal sets are merged first. Sets that agree in a band of
coordinates share a bucket. A bucket's members aren't all compared with each other:
they are compared with one pivot, then, while they still belong to different
components, with a number of pivots that grows with the logarithm of the bucket's
size. After the first pivot, all word runs are counted that no other component holds:
they bound the likeness of a text to any other, which rules out most texts that merely
share a long passage. What is left in different components after the pivots is joined on
the rarest word runs of each text, one of which any two near copies share. Pairs
inside a component can't change the result, so none of them is needed.
Each link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from touchline.llm.components import connected_components
from touchline.llm.tables import WORD, packed, stored
from touchline.llm.text_batches import mixed, shingles, split_words, text_slices

PIVOT_TURNS = 2


class Likeness(NamedTuple):
    """What counts as a near copy. The chance to miss a pair at the limit is (1 - limit^rows)^bands."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 20
    rows: int = 4


def fast_sketch(values: np.ndarray, row: np.ndarray, rows: int, size: int) -> np.ndarray:
    """Sketch of each row's set of 64-bit values; rows without values stay at the largest value."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    sketch = np.full(rows * size, empty)
    for turn in range(2 * size):
        thrown = mixed(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
        bins = (thrown % np.uint64(size)).astype(np.int64) if turn < size else turn - size
        # The turn leads, so values of earlier turns always stay.
        np.minimum.at(sketch, row * size + bins, (thrown >> np.uint64(8)) | np.uint64(turn << 56))
        open_rows = (sketch.reshape(rows, size) == empty).any(axis=1)
        left = open_rows[row]
        if not left.any():
            break
        values, row = values[left], row[left]
    return sketch.reshape(rows, size)


def _sketched(docs: DataFrame, like: Likeness) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, two set digests and the band keys of every row."""
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                n = len(part)
                values, row = shingles(split_words(part.column("text")), like.shingle_words, n)
                size = np.bincount(row, minlength=n)
                digests = []
                for salt in (1, 2):
                    total = np.zeros(n, np.uint64)
                    np.add.at(total, row, mixed(values + np.uint64(salt)))
                    digests.append(pa.array(total.view(np.int64)))
                sketch = fast_sketch(values, row, n, like.bands * like.rows).reshape(n, like.bands, like.rows)
                keys = np.tile(np.arange(like.bands, dtype=np.uint64), (n, 1))
                for k in range(like.rows):
                    keys = mixed(keys + sketch[:, :, k])
                keys = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * like.bands),
                                                pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(size.astype(np.int64)), *digests, keys],
                    names=["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sketches, "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>")


def _class_sets(wanted: DataFrame, classes: DataFrame, docs: DataFrame, like: Likeness) -> DataFrame:
    """The full set of each wanted class, sorted, as bytes: ``class_id``, ``held``."""
    sources = classes.join(wanted, "class_id").select("class_id", "source.*")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    texts = (texts.join(sources.withColumnRenamed("doc_id", "source_id"),
                        texts.doc_id.eqNullSafe(F.col("source_id")) & (texts.text_hash == sources.text_hash))
             .groupBy("class_id").agg(F.first("text").alias("text")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                values, row = shingles(split_words(part.column("text")), like.shingle_words, len(part))
                cuts = np.searchsorted(row, np.arange(len(part) + 1)).tolist()
                held = [values[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("class_id"), pa.array(held, pa.binary())],
                                                 names=["class_id", "held"])

    return stored(texts.mapInArrow(sets, "class_id long, held binary"), "near-copy-sets")


def _confirmed(pairs: DataFrame, held: DataFrame, like: Likeness) -> DataFrame:
    """The pairs ``a``, ``b`` of classes whose full sets are alike enough."""
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("held_a"), batch.column("held_b"), strict=True):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                if min(len(a), len(b)) * 100 < like.percent * max(len(a), len(b)):
                    good.append(False)
                    continue
                place = np.minimum(np.searchsorted(b, a), len(b) - 1)
                common = int((b[place] == a).sum())
                good.append(100 * common >= like.percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return (pairs.join(held.toDF("a", "held_a"), "a").join(held.toDF("b", "held_b"), "b")
            .mapInArrow(alike, "a long, b long"))


def _runs(held: DataFrame, classes: DataFrame) -> DataFrame:
    """Every word run of the given classes, with their columns: ``class_id``, ``run``, ..."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for class_id, one in zip(batch.column("class_id").to_pylist(), batch.column("held"), strict=True):
                values = np.frombuffer(one.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), class_id)), pa.array(values)], names=["class_id", "run"])

    return held.join(classes.select("class_id"), "class_id", "left_semi").mapInArrow(runs, "class_id long, run long").join(classes, "class_id")


def _linkable(open_classes: DataFrame, held: DataFrame, like: Likeness) -> DataFrame:
    """Classes that can be like one of another component: ``class_id``, ``total`` and ``common`` word runs.

    A run held by one component only is never in the common part of a pair
    of components, so ``common`` counts the others.
    """
    items = _runs(held, open_classes)
    spread = (items.groupBy("run").agg(F.min("component").alias("x"), F.max("component").alias("y"))
              .where("x < y").select("run", F.lit(1).alias("spread")))
    return (items.join(spread, "run", "left").groupBy("class_id").agg(F.count("*").alias("total"), F.count("spread").alias("common"))
            .where(F.col("common") * 100 >= F.col("total") * like.percent))


def _rare_run_pairs(open_classes: DataFrame, held: DataFrame, like: Likeness) -> DataFrame:
    """Pairs of classes in different components that share one of their rarest word runs.

    With all runs in one order, the first run that two sets have in common leaves room before
    it only for runs that the other one lacks. If their likeness reaches the limit, these are few,
    in the smaller set even fewer. The order starts with the runs that the fewest components hold,
    so sets that merely share a widespread passage don't meet.
    """
    items = _runs(held, open_classes)
    spread = items.groupBy("run", "component").agg(F.count("*").alias("classes")).groupBy("run").agg(
        F.count("*").alias("components"), F.sum("classes").alias("classes"))
    rarest = Window.partitionBy("class_id").orderBy("components", "classes", "run")
    missing = F.col("total") * (100 - like.percent)
    first = stored(items.join(spread, "run").withColumn("place", F.row_number().over(rarest))
                   .where((F.col("components") > 1) & (F.col("place") <= F.floor(missing / 100) + 1))
                   .select("run", "class_id", "component", "total", "place"), "near-copy-rare-runs")
    other = first.toDF("run", "other_id", "other_component", "other_total", "other_place")
    most = F.least(F.col("total") - F.col("place"), F.col("other_total") - F.col("other_place")) + 1
    return (first.where(F.col("place") <= F.floor(missing / (100 + like.percent)) + 1).join(other, "run")
            .where((F.col("component") != F.col("other_component"))
                   & (F.struct("total", "class_id") < F.struct(F.col("other_total").alias("total"), F.col("other_id").alias("class_id")))
                   & (most * 100 >= (F.col("total") + F.col("other_total") - most) * like.percent))
            .select(F.least("class_id", "other_id").alias("a"), F.greatest("class_id", "other_id").alias("b")).distinct())


def link_near_copies(docs: DataFrame, like: Likeness | None = None) -> DataFrame:
    """Group the rows of ``docs`` whose texts are near copies, directly or through others.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``group`` (a number of its
    own for every group, null for texts without words), ``component_id`` (the
    smallest ``doc_id`` in the group) and ``kept`` (whether the row has it), a
    row for each row given. Texts are alike if the common share of their
    distinct word runs reaches ``like.percent``. A text with fewer words than a
    run is one run; a text without words, or null, is like no other. Null ids
    count as larger than all others.
    """
    like = like or Likeness()
    rows = stored(_sketched(docs, like), "near-copy-sketches")
    classes = stored(rows.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b")
                     .agg(F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_hash")).alias("source"),
                          F.first("bands").alias("bands"))
                     .withColumn("class_id", F.monotonically_increasing_id()), "near-copy-classes")
    members = classes.select("class_id", F.col("n_shingles").alias("total"), F.col("n_shingles").alias("common"),
                             F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared, "bucket"), "near-copy-buckets")

    groups = None
    for turn in range(PIVOT_TURNS + 1):
        open_members = members.withColumn("component", F.col("class_id"))
        if groups is not None:
            open_members = members.join(groups, members.class_id == groups.node, "left").select(
                *members.columns, F.coalesce("component", "class_id").alias("component"))
            mixed_buckets = (open_members.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                             .where("x < y").select("bucket"))
            open_members = open_members.join(mixed_buckets, "bucket")
        if turn == 1:
            open_classes = stored(open_members.select("class_id", "component").distinct(), "near-copy-open")
            held = _class_sets(open_classes.select("class_id"), classes, docs, like)
            open_members = stored(open_members.drop("total", "common").join(_linkable(open_classes, held, like), "class_id"),
                                  "near-copy-linkable")
            members = open_members.drop("component")

        if turn < PIVOT_TURNS:
            # The first pivot is mostly the same in all buckets of a group; later every bucket draws its own.
            draw = F.xxhash64("class_id", "bucket") if turn else F.xxhash64("class_id")
            slot = F.pmod(draw, F.ceil(F.log2("size") / 2)) if turn else F.lit(0)
            other = F.struct("class_id", "component", "total", "common").alias("other")
            others = (open_members.groupBy("bucket", slot.alias("slot")).agg(F.min(F.struct(draw, other)).alias("pivot"))
                      .select("bucket", "pivot.other"))
            most = F.least("common", "other.common")
            likely = most * 100 >= (F.col("total") + F.col("other.total") - most) * like.percent
            pairs = (open_members.join(others, "bucket").where((F.col("component") != F.col("other.component")) & likely)
                     .select(F.least("class_id", "other.class_id").alias("a"), F.greatest("class_id", "other.class_id").alias("b")).distinct())
        else:
            pairs = _rare_run_pairs(open_members.select("class_id", "component", "total").distinct(), held, like)
        pairs = stored(pairs, "near-copy-pairs")
        if pairs.isEmpty():
            continue
        if turn == 0:
            held = _class_sets(pairs.select("a").union(pairs.select("b")).distinct().toDF("class_id"), classes, docs, like)
        links = _confirmed(pairs, held, like)
        if groups is not None:
            # Links of earlier turns are already told by each class's component.
            links = links.union(groups.where("node != component"))
        groups = stored(connected_components(links), "near-copy-groups")

    named = classes.select("class_id", "n_shingles", "set_a", "set_b", "least_id")
    if groups is None:
        named = named.withColumn("component", F.col("class_id")).withColumn("component_id", F.col("least_id"))
    else:
        named = named.join(groups, named.class_id == groups.node, "left").withColumn("component", F.coalesce("component", "class_id"))
        least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
        named = named.join(least, "component")
    named = named.select("n_shingles", "set_a", "set_b", F.col("component").alias("group"), "component_id")
    return (rows.drop("bands").join(named, ["n_shingles", "set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "text_hash", "n_shingles", "group", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_copies(docs: DataFrame, like: Likeness | None = None) -> DataFrame:
    """Keep one row of each group of near copies, and every row without words."""
    kept = (link_near_copies(docs, like).where("group is not null").groupBy("group", "doc_id", "text_hash").count()
            .groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "count")).alias("row"))
            .select(F.col("row.doc_id").alias("kept_id"), F.col("row.text_hash").alias("kept_hash"),
                    (F.col("row.count") > 1).alias("repeated")))
    kept = stored(kept, "near-copy-kept")
    rows = packed(docs, "doc_id", "text")
    matching = rows.join(kept, rows.doc_id.eqNullSafe(kept.kept_id) & (F.xxhash64("text") == kept.kept_hash))
    once = matching.where("not repeated").unionByName(
        matching.where("repeated").dropDuplicates(["kept_id", "kept_hash"]))
    wordless = docs.where(~F.coalesce(F.col("text").rlike(WORD), F.lit(False)))
    return once.select("document.*").unionByName(wordless)

"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Anchors are scored against all rows in tiles of bounded size. A first pass finds each
anchor's positives, its best rows of the same label. A positive opens a window of
scores, a share of its own, and the second pass hands on what a tile holds for these
windows. Positives and candidates then meet in one shuffle that sorts each anchor's
pairs by descending score and id. A single pass over that stream opens a window
at every positive and emits the negatives that fall into it, so no anchor's pairs are
ever gathered in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from touchline.llm.tables import stored

TILE_ANCHORS = 2048
TILE_ROWS = 16_384
#: Anchors scored at once; bounds the score matrix to a few dozen megabytes.
SCORED_AT_ONCE = 128
SCALE = 256
NONE = np.iinfo(np.int64).min
PAIRS = "anchor_row long, anchor_id long, row long, id long, positive boolean, score long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer components as doubles; shorter vectors are filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(SCALE * np.asarray(lists.flatten(), np.float64))
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer-valued vectors; those beyond a long stay at its ends."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    ends = np.iinfo(np.int64)
    return np.clip(whole(a) @ whole(b).T, ends.min + 1, ends.max).astype(np.int64)


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores above NONE; of equal ones the first."""
    open_ = np.flatnonzero(scores > NONE)
    if len(open_) > count:
        values = scores[open_]
        last = np.partition(values, len(values) - count)[len(values) - count]
        over = open_[values > last]
        open_ = np.concatenate((over, open_[values == last][:count - len(over)]))
    return open_


def _tiles(anchors: DataFrame, rows: DataFrame, pick) -> DataFrame:
    """Score every anchor against every row, tile by tile, and return the pairs that ``pick`` chooses."""
    blocks, slices = -(-anchors.count() // TILE_ANCHORS), -(-rows.count() // TILE_ROWS)

    def numbered(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(count, 1) - 1)))

    # Both sides need numbers of one type, as equal ones of different types go to different partitions.
    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(max(count, 1))).cast("int")

    left = anchors.withColumn("block", dealt(blocks)).withColumn("slice", numbered(slices))
    right = rows.withColumn("slice", dealt(slices)).withColumn("block", numbered(blocks))

    def scored(some: pa.Table, others: pa.Table) -> pa.Table:
        columns = [[] for _ in range(6)]
        if len(some) and len(others):
            others = others.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            row, ids, label = (others.column(c).to_numpy() for c in ("row", "vec_id", "label"))
            width = max(int(np.max(t.column("vector").combine_chunks().value_lengths().to_numpy())) for t in (some, others))
            vectors = _matrix(others.column("vector"), width)
            for start in range(0, len(some), SCORED_AT_ONCE):
                part = some.slice(start, SCORED_AT_ONCE)
                products = inner_products(_matrix(part.column("vector"), width), vectors)
                for anchor, scores in zip(part.drop(["vector"]).to_pylist(), products, strict=True):
                    chosen, positive = pick(anchor, scores, row, label)
                    for column, values in zip(columns, (np.full(len(chosen), anchor["row"]), np.full(len(chosen), anchor["vec_id"]), row[chosen],
                                                        ids[chosen], np.full(len(chosen), positive), scores[chosen]), strict=True):
                        column.append(values)
        kinds = (np.int64,) * 4 + (bool, np.int64)
        return pa.table([pa.array(np.concatenate(c) if c else np.zeros(0, k), pa.from_numpy_dtype(k)) for c, k in zip(columns, kinds, strict=True)],
                        names=["anchor_row", "anchor_id", "row", "id", "positive", "score"])

    return left.groupBy("block", "slice").cogroup(right.groupBy("block", "slice")).applyInArrow(scored, PAIRS)


def mine_hard_negatives(rows: DataFrame, anchors: Column, *, vector: str = "embedding", positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95)) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels in the positive's window.

    ``rows`` has ``vec_id``, ``label`` and a ``vector`` column; ``anchors`` says
    which rows are anchors. Scores are inner products of the components times 256,
    rounded down. Positives are an anchor's first ``positives`` other rows of its
    label. A negative fits a positive if its score is between the two percentages
    in ``window`` of the positive's. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without a label, an id or a vector, or with a null or non-finite component,
    take no part. Equal scores go by ``vec_id``. Repeated rows stand for themselves,
    so an anchor that occurs twice has the other copy as a positive and its results twice. Anchors
    without a positive, and positives without a negative, give no rows.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = stored(rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & finite)
                    .select(F.col("vec_id").cast("long"), F.col("label").cast("string").alias("label"), F.col(vector).alias("vector"),
                            F.coalesce(anchors, F.lit(False)).alias("anchor"), F.monotonically_increasing_id().alias("row")), "negative-rows")
    asked = stored(usable.where("anchor").drop("anchor"), "negative-anchors")
    usable = usable.drop("anchor")

    def same_label(anchor: dict, scores: np.ndarray, row: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, bool]:
        return _best(np.where((label == anchor["label"]) & (row != anchor["row"]), scores, NONE), positives), True

    order = Window.partitionBy("anchor_row").orderBy(F.col("score").desc(), "id", "row")
    found = stored(_tiles(asked, usable, same_label).withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
                   .drop("place"), "negative-positives")

    low, high = window

    def in_windows(anchor: dict, scores: np.ndarray, row: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, bool]:
        others, chosen = label != anchor["label"], []
        for score in set(anchor["scores"]):
            inside = others & (scores >= -(-low * score // 100)) & (scores <= high * score // 100)
            chosen.append(_best(np.where(inside, scores, NONE), negatives))
        return np.unique(np.concatenate(chosen)), False

    opened = found.groupBy(F.col("anchor_row").alias("row")).agg(F.collect_list("score").alias("scores"))
    near = _tiles(stored(asked.join(opened, "row"), "negative-anchors"), usable, in_windows)
    stream = (found.union(near).repartition("anchor_row")
              .sortWithinPartitions("anchor_row", F.col("score").desc(), F.col("positive").desc(), "id", "row"))

    def emitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            out = []
            for anchor_row, anchor_id, _, other, positive, score in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor_row != current:
                    current, windows = anchor_row, []
                if positive:
                    windows.append([other, score, 0])
                    continue
                for one in windows:
                    if one[2] < negatives and low * one[1] <= 100 * score <= high * one[1]:
                        one[2] += 1
                        out.append((anchor_id, one[0], one[2], other, one[1], score))
            columns = list(zip(*out, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 2 else pa.int64()) for i, c in enumerate(columns)],
                names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return stream.mapInArrow(emitted, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

"""Near-duplicate vectors through a navigable graph.

Vectors are dealt to the shards of their nearest centroids, so neighbouring shards
overlap. In each shard a flat graph is built: every vector is linked to near ones in
different directions (robust pruning). A vector's neighbour lists from all of its
shards are then united. The search walks this graph greedily from the medoids
towards each vector and, once in range, goes on to the neighbours of every hit until
no new hit turns up. All hits are verified in double precision. Each search audits
itself: some vectors of a shard are compared with all others, and if a
hit was missed, the shard is searched again with a wider beam.

Equal vectors are merged before, and shards are split into blocks of bounded size
that are searched pair by pair, so no task holds an unbounded group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from touchline.llm.components import connected_components
from touchline.llm.tables import stored

OVERLAP = 4
BLOCK_ROWS = 3000
SAMPLE_ROWS = 20_000
DEGREE = 16
CANDIDATES = 48
SLACK = 1.2
BEAM = 24
SCAN_AT = 48
AUDITED = 24


def robust_graph(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each unit vector, padded with -1.

    The nearest candidate is linked; candidates that are much closer to it than to
    the vector itself are dropped, and so on. Two arbitrary links for each vector
    keep the graph in one piece.
    """
    n = len(vectors)
    likeness = vectors @ vectors.T
    np.fill_diagonal(likeness, -2)
    width = min(CANDIDATES, n - 1)
    links = np.full((n, DEGREE + 2), -1, np.int64)
    if not width:
        return links
    near = np.argpartition(-likeness, width - 1, axis=1)[:, :width]
    own = np.take_along_axis(likeness, near, axis=1)
    distance, open_ = np.sqrt(np.maximum(2 - 2 * own, 0)), np.ones_like(near, bool)
    every = np.arange(n)
    for k in range(min(DEGREE, width)):
        best = np.argmin(np.where(open_, distance, np.inf), axis=1)
        chosen, some = near[every, best], open_.any(axis=1)
        links[some, k] = chosen[some]
        between = np.sqrt(np.maximum(2 - 2 * likeness[chosen[:, None], near], 0))
        open_ &= SLACK * between > distance
        open_[every, best] = False
    order = np.random.default_rng(n).permutation(n)
    links[order, DEGREE], links[order, DEGREE + 1] = np.roll(order, 1), np.roll(order, -1)
    return links


def range_search(vectors: np.ndarray, links: np.ndarray, starts: np.ndarray, asked: np.ndarray, least: float,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position in ``asked``, vector) with a cosine of at least ``least``, found from ``starts``.

    A walk ends after ``beam`` steps if nothing nearer than ``least`` is left to
    visit. Where hits are so many that walking costs more than comparing, the rest is compared directly.
    """
    margin = least - 1e-4
    seen = np.full((len(asked), len(vectors)), -3, np.float32)
    seen[:, starts] = vectors[asked] @ vectors[starts].T
    waiting = seen.copy()
    active = np.arange(len(asked))
    for step in range(len(vectors) + 1):
        best = np.argmax(waiting[active], axis=1)
        value = waiting[active, best]
        go = (value > -3) & ((step < beam) | (value >= margin))
        if step >= SCAN_AT:
            seen[active[go]] = vectors[asked[active[go]]] @ vectors.T
            break
        active, best = active[go], best[go]
        if not len(active):
            break
        waiting[active, best] = -3
        near = links[best]
        rows, places = np.repeat(active, near.shape[1]), near.reshape(-1)
        new = places >= 0
        rows, places = rows[new], places[new]
        new = seen[rows, places] <= -3
        rows, places = rows[new], places[new]
        found = np.einsum("ij,ij->i", vectors[asked[rows]], vectors[places])
        seen[rows, places] = waiting[rows, places] = found
    return np.nonzero(seen >= margin)


def _linked(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links inside one pair of blocks: for each node its link count there and a node it hangs together with."""
    exact = np.stack([np.frombuffer(v, np.float64) for v in group["vector"]])
    vectors = exact.astype(np.float32)
    nodes, blocks = group["node"].to_numpy(), group["block"].to_numpy()
    order = np.argsort(nodes)
    lists = [np.asarray(x) for x in group["near"]]
    links = np.full((len(nodes), max(map(len, lists), default=1) or 1), -1, np.int64)
    for i, near in enumerate(lists):
        place = np.minimum(np.searchsorted(nodes, near, sorter=order), len(nodes) - 1)
        links[i, :len(near)] = np.where(nodes[order[place]] == near, order[place], -1)
    starts = []
    for block in np.unique(blocks):
        inside = np.flatnonzero(blocks == block)
        starts.append(inside[np.argmax(vectors[inside] @ vectors[inside].mean(axis=0))])
    audited = np.random.default_rng(len(nodes)).permutation(len(nodes))[:AUDITED]
    truth = int((vectors[audited] @ vectors.T >= least + 1e-4).sum())
    beam = BEAM
    while len(range_search(vectors, links, np.array(starts), audited, least + 2e-4, beam)[0]) < truth and beam < len(nodes):
        beam *= 2
    a, b = [], []
    for part in np.array_split(np.arange(len(nodes)), len(nodes) // 1000 + 1):
        x, y = range_search(vectors, links, np.array(starts), part, least, beam)
        a.append(part[x])
        b.append(y)
    a, b = np.concatenate(a), np.concatenate(b)
    # A link that only one side found counts for both.
    pairs = np.unique(np.minimum(a, b) * len(nodes) + np.maximum(a, b))
    a, b = pairs // len(nodes), pairs % len(nodes)
    cross = (a != b) & ((blocks[a] != blocks[b]) | (group["low"].iloc[0] == group["high"].iloc[0]))
    a, b = a[cross], b[cross]
    true = np.concatenate([np.einsum("ij,ij->i", exact[i], exact[j]) >= least for i, j in zip(
        np.array_split(a, len(a) // 50_000 + 1), np.array_split(b, len(a) // 50_000 + 1), strict=True)])
    a, b = a[true], b[true]
    # Overlapping shards find a link twice; the first common shard counts it.
    shards = np.stack(group["shards"])
    common = shards[a][:, :, None] == shards[b][:, None, :]
    first = np.where(common, shards[a][:, :, None], np.iinfo(np.int64).max).min(axis=(1, 2)) == group["shard"].iloc[0]
    copies, count = group["copies"].to_numpy(), np.zeros(len(nodes), np.int64)
    np.add.at(count, a[first], copies[b[first]])
    np.add.at(count, b[first], copies[a[first]])
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
    hit = np.zeros(len(nodes), bool)
    hit[a] = hit[b] = True
    return pd.DataFrame({"node": nodes[hit], "links": count[hit], "root": nodes[root[hit]]})


def _centroids(classes: DataFrame) -> np.ndarray:
    """Unit centroids from a bounded sample; their number grows with the root of the largest label's size."""
    sizes = classes.groupBy("label", F.length("vector")).count().agg(F.sum("count"), F.max("count")).first()
    share = SAMPLE_ROWS / max(1, sizes[0] or 0)
    rows = classes.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) / 1e6 < share).select("vector").collect()
    width = max((len(r.vector) for r in rows), default=8)
    sample = np.stack([np.frombuffer(r.vector, np.float64) for r in rows if len(r.vector) == width] or [np.ones(width // 8)])
    count = int(min(len(sample), np.ceil(np.sqrt(sizes[1] or 1) / 4)))
    sample = sample[np.lexsort(sample.T[:2])]
    centers = sample[np.random.default_rng(1).permutation(len(sample))[:count]]
    for _ in range(8):
        own = np.argmax(sample @ centers.T, axis=1)
        sums = np.stack([sample[own == k].sum(axis=0) if (own == k).any() else centers[k] for k in range(count)])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centers


def link_vectors(rows: DataFrame, *, least: float = 0.93) -> DataFrame:
    """Link vectors with equal ``label`` and a cosine of at least ``least``.

    Returns ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (whether it is
    the row's own), one row for each row given. Rows whose label is null, and
    vectors that are null, zero, empty or hold null or non-finite
    values link with nothing; so do vectors of different lengths.
    """
    def usable(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    fine = F.coalesce(F.col("label").isNotNull() & F.forall("embedding", usable) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.select("vec_id", "label", "embedding", fine.alias("fine"))
    merged = rows.where("fine").groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))

    def scaled(batches):
        for batch in batches:
            units = []
            for value in batch.column("embedding"):
                x = np.asarray(value.values, np.float64)
                x = x / np.abs(x).max()
                units.append((x / np.linalg.norm(x)).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(units, pa.binary())], names=[*batch.schema.names, "vector"])

    classes = merged.withColumn("node", F.monotonically_increasing_id())
    classes = stored(classes.mapInArrow(scaled, f"label {classes.schema['label'].dataType.simpleString()}, embedding "
                                        f"{classes.schema['embedding'].dataType.simpleString()}, copies long, least_id long, node long, vector binary"),
                     "vector-classes")
    centers = _centroids(classes)

    def dealt(batches):
        for batch in batches:
            chosen = []
            for value in batch.column("vector"):
                x = np.frombuffer(value.as_buffer(), np.float64)
                near = centers @ x if len(x) == centers.shape[1] else np.zeros(1)
                chosen.append(np.sort(np.argsort(-near, kind="stable")[:OVERLAP]))
            width = max(map(len, chosen), default=1)
            shards = pa.array([np.pad(c, (0, width - len(c)), mode="edge").astype(np.int64) for c in chosen], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, shards], names=[*batch.schema.names, "shards"])

    label = classes.schema["label"].dataType.simpleString()
    placed = classes.select("label", "node", "copies", "vector").mapInArrow(
        dealt, f"label {label}, node long, copies long, vector binary, shards array<long>")
    key = ["label", "size", "shard"]
    placed = placed.withColumn("size", F.length("vector")).withColumn("shard", F.explode(F.array_distinct("shards")))
    placed = stored(placed, "vector-shards")
    blocks = placed.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    placed = placed.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))

    def built(group: pd.DataFrame) -> pd.DataFrame:
        links = robust_graph(np.stack([np.frombuffer(v, np.float64) for v in group["vector"]]).astype(np.float32))
        nodes = group["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "near": [nodes[x[x >= 0]] for x in links]})

    lists = placed.select(*key, "block", "node", "vector").groupBy(*key, "block").applyInPandas(built, "node long, near array<long>")
    graph = stored(lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "vector-graph")

    # Every block meets itself and each other block of its shard once.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = (placed.join(graph, "node").withColumn("other", other)
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    found = stored(paired.drop("other", "blocks").groupBy(*key, "low", "high").applyInPandas(
        lambda group: _linked(group, least), "node long, links long, root long"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "linked")
    named = (classes.select("label", "embedding", "node", "copies", "least_id")
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, F.col("node") == F.col("linked"), "left").withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(smallest, "component").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    linked = rows.where("fine").join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not fine").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

"""Merkle manifest of a table: one digest that vouches for every row.

Each row becomes a leaf, the SHA-256 of its values. The leaves of a part, such as
a source, form a tree: at every level, nodes are joined to their siblings by
computed index, the node in slot zero asking for the ones behind it, and each
run of siblings emits its parent. The roots of all parts form one more tree.
A row's proof lists the siblings on its way to the root, so anyone who holds the
root can check a single row without reading the others.

Positions are found from a range-sorted copy of the leaves and the sizes of its
partitions, so a part of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from touchline.llm.tables import stored

SLOTS = 16


def _alone() -> Column:
    """Whether a run holds the only node left of its tree, which then is the root."""
    return (F.col("run") == 0) & (F.size("children") == 1)


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) over values, each as its UTF-8 byte count, a colon and its text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hex) over all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: F.concat(step["left"], step["right"]))), 256)


def _positioned(nodes: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number the nodes of every ``tree`` from 0 in the given order, which starts with the tree."""
    # The upper bits of ``place`` number the partition, the lower ones the row in it.
    rows = stored(nodes.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("place", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("part", F.shiftright("place", 33))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("tree", "part").agg(F.count("*").alias("size"), F.min("place").alias("first"))
               .select("tree", "part", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("offset")))
    return (rows.join(offsets, ["tree", "part"]).withColumn("position", F.col("place") + F.col("offset"))
            .drop("place", "part", "offset"))


def _runs(nodes: DataFrame) -> DataFrame:
    """Join every node in slot zero to its siblings: ``tree``, ``run`` and the digests of its ``children``."""
    first = F.col("position")
    wanted = nodes.where(first % SLOTS == 0).select(
        "tree", F.floor(first / SLOTS).alias("run"), F.explode(F.sequence(first, first + (SLOTS - 1))).alias("position"))
    return (wanted.join(nodes.select("tree", "position", "digest"), ["tree", "position"]).groupBy("tree", "run")
            .agg(F.array_sort(F.collect_list(F.struct("position", "digest"))).alias("found"))
            .select("tree", "run", F.col("found.digest").alias("children")))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The runs of every level from the leaves up, until each tree has one node left."""
    levels = []
    while True:
        levels.append(stored(_runs(nodes), "manifest-level"))
        above = levels[-1].where(~_alone())
        if above.isEmpty():
            return levels
        nodes = above.select("tree", F.col("run").alias("position"), F.sha2(F.array_join("children", ""), 256).alias("digest"))


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of every tree's root."""
    found = [runs.where(_alone()).select("tree", F.col("children")[0].alias("digest")) for runs in levels]
    roots = found[0]
    for more in found[1:]:
        roots = roots.union(more)
    return roots


def _proof(slot: Column) -> Column:
    """Proof of the node in ``slot`` of a run that knows the proof ``above`` it."""
    step = F.struct(F.concat_ws("", F.slice("children", F.lit(1), slot)).alias("left"),
                    F.concat_ws("", F.slice("children", slot + 2, F.lit(SLOTS))).alias("right"))
    return F.when(_alone(), F.col("above")).otherwise(F.concat(F.array(step), F.col("above")))


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The runs of the lowest level with the proof ``above`` their parents and the other columns of ``tops``.

    ``tops`` has a row for each tree, with the proof ``above`` its root.
    """
    carried = [c for c in tops.columns if c not in {"tree", "above"}]
    runs = None
    for level in reversed(levels):
        known = level.where(_alone()).select("tree", "run").join(tops, "tree").select("tree", "run", "above", *carried)
        if runs is not None:
            known = known.union(runs.select("tree", F.posexplode("children").alias("slot", "digest"), "run", "children", "above", *carried)
                                .select("tree", (F.col("run") * SLOTS + F.col("slot")).alias("run"), _proof(F.col("slot")).alias("above"),
                                        *carried))
        runs = level.join(known, ["tree", "run"])
    return runs


def build_manifest(rows: DataFrame, columns: list[str], *, part: str, key: str, keep: list[str] | None = None) -> DataFrame:
    """Build the tree over ``columns`` of all rows, in ascending order of ``key`` within each ``part``.

    Returns for each row ``key`` and the columns in ``keep`` with ``leaf``,
    ``subroot`` (of its part), ``root`` and ``proof``, a list of the siblings to
    the ``left`` and ``right`` at each level. Null parts and keys come first and
    count like any other. Repeated rows are leaves of their own; rows with equal
    keys are ordered by their leaves. An empty table gives no rows.
    """
    keep = keep or []
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), F.col(key).alias("key"), row_digest(*(F.col(c) for c in columns)).alias("digest"),
                                F.struct(F.lit(1).alias("_"), *keep).alias("kept")), "manifest-leaves")
    order = [F.col("tree").asc(), F.col("key").asc_nulls_first(), F.col("digest").asc()]
    leaves = stored(_positioned(leaves, order, "manifest-order"), "manifest-leaves")
    levels = _levels(leaves)

    parts = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("part_name"), "digest")
    parts = stored(_positioned(parts, [F.col("tree").asc(), F.col("part_name").asc()], "manifest-order"), "manifest-parts")
    upper = _levels(parts)
    no_steps = F.array().cast("array<struct<left: string, right: string>>")
    top = _roots(upper).select("tree", no_steps.alias("above"), F.col("digest").alias("root"))
    slot = F.col("position") % SLOTS
    tops = stored(parts.withColumn("run", F.floor(F.col("position") / SLOTS)).join(_with_proofs(upper, top), ["tree", "run"])
                  .select(F.col("part_name").alias("tree"), _proof(slot.cast("int")).alias("above"), F.col("digest").alias("subroot"), "root"),
                  "manifest-parts")

    return (leaves.withColumn("run", F.floor(F.col("position") / SLOTS)).join(_with_proofs(levels, tops), ["tree", "run"])
            .select(F.col("key").alias(key), *(F.col("kept")[c].alias(c) for c in keep), F.col("digest").alias("leaf"), "subroot", "root",
                    _proof(slot.cast("int")).alias("proof")))

"""Mixing of sources to target shares with a low-discrepancy schedule.

Each source's documents are laid end to end in hashed order and cut into blocks
of equal size. The schedule has one slot for every block to take: slot ``i``
gets the point ``frac((i + 1/2) * golden ratio)``, and the source whose share of
the unit interval holds that point. Any stretch of the schedule then holds every
source close to its share. The n-th slot of a source takes its n-th block;
sources that are to give more than they have start again from their first block.

A position in the mix counts words, with ``block_words`` for every slot. Each copy
of a document stands where its first word does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from touchline.llm.tables import WORD, packed, running_total, stored

BLOCK_WORDS = 512
MAX_REPEATS = 3
GOLDEN = 0.6180339887498949


def cycling_weight(rank: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by the 0-based rank of a source."""
    return (rank % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weight=cycling_weight, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_no``, ``source_size``, ``target``.

    All sources together give as many words as there are, shared by weight. No
    source gives more than ``max_repeats`` times its size: what is above goes to
    the others by weight, until none is above. ``weight`` maps a source's rank
    (by code point, null last) to its weight. There is one row per source, so
    ranking them in one task is safe.
    """
    everything = Window.partitionBy()
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", weight(F.col("source_no")))
              .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats))))
    # In the order of limit / weight, the sources that hit their limit come first.
    earlier = (Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = ranked.withColumn("full", F.col("limit") * weights <= left * F.col("weight"))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    rest = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0)))
    return level.select("source", "source_no", "source_size",
                        F.when(F.col("full"), F.col("limit")).otherwise(rest * F.col("weight") / open_weight).alias("target"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots of the mix: ``slot``, ``source_no``, ``epoch``, ``block``, ``start``, ``stop``.

    ``start`` and ``stop`` are word positions in the source's stream. Each
    source gets exactly the blocks that its target needs; the last is cut short.
    """
    spark = targets.sparkSession
    size = F.col("source_size")
    quotas = (targets.where("source_size > 0")
              .withColumn("words", F.round("target").cast("long"))
              .withColumn("epochs", F.floor(F.col("words") / size)).withColumn("rest", F.col("words") % size)
              .withColumn("blocks", F.ceil(size / block_words))
              .withColumn("quota", F.col("epochs") * F.col("blocks") + F.ceil(F.col("rest") / block_words)))
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    quotas = stored(quotas.withColumn("low", F.coalesce(F.sum("quota").over(before), F.lit(0))), "mix-quotas")
    total, sources = quotas.agg(F.coalesce(F.sum("quota"), F.lit(0)), F.count("*")).first()

    # A point finds its source through a grid over the unit interval, an equi-join.
    cells = 4 * max(sources, 1)
    low, high = F.col("low") / F.lit(float(max(total, 1))), (F.col("low") + F.col("quota")) / F.lit(float(max(total, 1)))
    grid = quotas.select("source_no", low.alias("low_point"), high.alias("high_point"), F.explode(
        F.sequence(F.floor(low * cells), F.floor(high * cells))).alias("cell"))
    points = (spark.range(total).withColumnRenamed("id", "slot")
              .withColumn("point", (F.col("slot") + 0.5) * F.lit(GOLDEN) % 1.0)
              .withColumn("cell", F.floor(F.col("point") * cells)))
    stretch = max(1, int(total ** 0.5))
    placed = (points.join(grid, "cell").where("point >= low_point and point < high_point")
              .select("slot", "source_no", F.floor(F.col("slot") / stretch).alias("stretch"), F.lit(1).alias("one")))
    ranked = running_total(placed, ["source_no"], "stretch", ["slot"], "one", "rank").select("slot", "source_no", "rank")
    # The points give a source a few slots more or less than its quota.
    given = placed.groupBy("source_no").count()
    missing = (quotas.join(given, "source_no", "left").withColumn("given", F.coalesce("count", F.lit(0)))
               .where("given < quota")
               .select("source_no", F.explode(F.sequence("given", F.col("quota") - 1)).alias("rank"))
               .withColumn("late", F.row_number().over(Window.orderBy("rank", "source_no")) - 1)
               .select((F.col("late") + total).alias("slot"), "source_no", "rank"))
    start = F.col("block") * block_words
    end = F.when(F.col("epoch") < F.col("epochs"), size).otherwise(F.col("rest"))
    return (ranked.unionByName(missing).join(quotas, "source_no").where("rank < quota")
            .withColumn("epoch", F.floor(F.col("rank") / F.col("blocks"))).withColumn("block", F.col("rank") % F.col("blocks"))
            .select("slot", "source_no", "epoch", "block", start.alias("start"),
                    F.least(start + block_words, end).alias("stop")))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes from each document of ``docs``.

    Returns ``doc_id``, ``size`` (words; 0 for null texts), ``source_size``,
    ``target`` (of its source), ``taken`` and ``positions`` (where in the mix each
    copy begins, also one that is cut short), with one row for each row given.
    Documents without words give nothing. The order within a source depends on
    ``doc_id``, text and ``seed`` alone, so reruns agree. ``options`` are those of
    ``place_documents``.
    """
    return place_documents(docs, **options).drop("source", "place")


def _place(seed: int) -> Column:
    return F.xxhash64("doc_id", "text", F.lit(seed))


def place_documents(docs: DataFrame, *, weight=cycling_weight, max_repeats: int = MAX_REPEATS,
                    block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """``mix_documents`` with each row's ``source`` and ``place``, the hash that orders the source."""
    sized = docs.select("doc_id", "source", _place(seed).alias("place"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = stored(sized, "mix-sizes")
    targets = stored(source_targets(sized, weight, max_repeats), "mix-targets")
    slots = schedule(targets, block_words)

    parts = max(1, int(sized.count() ** 0.5))
    width = 2 ** 64 // parts + 1
    numbered = sized.join(targets, sized.source.eqNullSafe(targets.source)).drop(targets.source)
    numbered = numbered.withColumn("part", F.floor((F.col("place").cast("double") + 2.0 ** 63) / F.lit(float(width))))
    laid = running_total(numbered, ["source_no"], "part", ["place", "size"], "size", "begin")
    laid = stored(laid.select("doc_id", "source", "place", "size", "source_no", "source_size", "target", "begin"), "mix-stream")
    pieces = laid.where("size > 0").select("source_no", "begin", "size", F.explode(F.sequence(
        F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words))).alias("block"))
    overlap = F.least(F.col("stop"), F.col("begin") + F.col("size")) - F.greatest("start", "begin")
    # Only the block that holds a document's first word says where a copy begins.
    first = (F.col("block") == F.floor(F.col("begin") / block_words)) & (overlap > 0)
    position = F.col("slot") * block_words + F.col("begin") % block_words
    taken = (pieces.join(slots, ["source_no", "block"]).groupBy("source_no", "begin")
             .agg(F.sum(F.greatest(overlap, F.lit(0))).alias("taken"),
                  F.sort_array(F.collect_list(F.when(first, position))).alias("positions")))
    # Documents without words share their place with the next document, but take nothing.
    return (laid.join(taken, ["source_no", "begin"], "left")
            .select("doc_id", "source", "place", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"),
                    F.when(F.col("size") > 0, F.coalesce("positions", F.array())).otherwise(F.array()).alias("positions")))


def repeat_by_mix(docs: DataFrame, *, seed: int = 1, **options) -> DataFrame:
    """The mixed corpus in its order: each row of ``docs`` as often as the mix takes it whole.

    ``mix_position`` is added and says where in the mix a copy begins. A document
    that the end of its source's share cuts counts if at least half of it is
    taken. Documents without words are left out.
    """
    mix = place_documents(docs, seed=seed, **options).where("size > 0")
    # One key, in which nulls are equal, lets the window use the join's partitions.
    key = F.struct("place", "doc_id", "source").alias("key")
    # Equal rows share their place: the n-th of them gets the n-th list of positions.
    copies = (mix.withColumn("copies", F.slice("positions", 1, F.round(F.col("taken") / F.col("size")).cast("int")))
              .groupBy(key).agg(F.sort_array(F.collect_list("copies")).alias("copies")).withColumnRenamed("key", "mixed_key"))
    rows = packed(docs.drop("mix_position"), "doc_id", "source", "text").select("document", "doc_id", "source", _place(seed).alias("place"))
    return (rows.select("document", key).join(copies, F.col("key") == F.col("mixed_key"))
            .withColumn("own", F.get("copies", F.row_number().over(Window.partitionBy("mixed_key").orderBy("mixed_key")) - 1))
            .select("document", F.explode("own").alias("mix_position"))
            .select("document.*", "mix_position").orderBy("mix_position"))

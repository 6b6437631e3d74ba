"""Small helpers shared by the corpus jobs: training splits, running totals, packed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from touchline.session import stored

WORD = r"[^\x20\x09-\x0D]+"


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and whole rows as ``document``, so that no other column clashes with a result's."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), *columns)


def fold_of(key: Column, folds: int = 5) -> Column:
    """Fold number of a row: the CRC-32 of its key as text, modulo ``folds``; -1 for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(-1))


def running_total(rows: DataFrame, keys: list[str], part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows with the same ``keys``.

    ``part`` numbers consecutive stretches of the order, so that no task needs
    more than one stretch, or one total for each stretch, of even the largest key.
    """
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*keys, part).agg(F.sum(value).alias("part_total"))
               .select(*keys, part, F.coalesce(F.sum("part_total").over(before), F.lit(0)).alias("part_offset")))
    return (rows.withColumn(name, F.sum(value).over(inside) - F.col(value))
            .join(offsets, [*keys, part])
            .withColumn(name, F.col(name) + F.col("part_offset")).drop("part_offset"))

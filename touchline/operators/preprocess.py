"""Scaling, one-hot coding, the design matrix and the exact stratified split.

Fitting follows the Spark ML pattern: ``fit`` runs one aggregation and keeps
only its small summary (means and deviations, minima and maxima, category
vocabularies, class and bucket counts); ``transform`` is a projection with
those values as literals, so applying a fitted step never shuffles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.features import FORM_COLUMNS, KEY, NUMERIC_COLUMNS

HASH_DIGITS = 32
#: Hash digits by which the split counts rows at a time.
COUNTED_DIGITS = 3
#: The split ranks at most this many rows of a class, unless more have one hash.
RANKED_ROWS = 10_000


@dataclass
class ZScoreModel:
    """Per-column mean and population standard deviation."""

    columns: list[str]
    means: dict[str, float | None]
    stds: dict[str, float | None]

    def transform(self, df: DataFrame) -> DataFrame:
        """z = (x − mean)/sd; 0 where sd is 0; null where x is null."""
        out = []
        for c in self.columns:
            mean, sd = self.means[c], self.stds[c]
            if mean is None:
                z = F.lit(None).cast("double")
            elif not sd:
                z = F.when(F.col(c).isNotNull(), F.lit(0.0))
            else:
                z = (F.col(c) - F.lit(mean)) / F.lit(sd)
            out.append(z.cast("double").alias(c))
        keep = [F.col(c) for c in df.columns if c not in self.columns]
        return df.select(*keep, *out).select(*df.columns)


def fit_zscore(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> ZScoreModel:
    """Fit means and population deviations over each column's non-null values."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    return ZScoreModel(list(columns), {c: stats[f"m_{c}"] for c in columns},
                       {c: stats[f"s_{c}"] for c in columns})


def zscore_features(features: DataFrame) -> DataFrame:
    """The four numeric match features z-scored, fitted on all rows."""
    model = fit_zscore(features)
    return model.transform(features.select(*KEY, *NUMERIC_COLUMNS))


def minmax_column(df: DataFrame, column: str, out: str) -> DataFrame:
    """(x − min)/(max − min) over non-null values; null when max = min.

    The bounds are scalar subqueries computed once, not a cross join.
    """
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    scaled = F.try_divide(F.col(column) - lo, hi - lo)
    return df.withColumn(out, F.when(hi != lo, scaled).cast("double"))


@dataclass
class OneHotModel:
    """Observed values of each category column, in code-point order."""

    vocab: dict[str, list[str]]

    @property
    def output_columns(self) -> list[str]:
        return [f"{c}_{v}" for c, values in self.vocab.items() for v in values]

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Replace each category column by one 0/1 column per observed value."""
        indicators = [F.when(F.col(c) == v, 1).otherwise(0).cast("int").alias(f"{c}_{v}")
                      for c, values in self.vocab.items() for v in values]
        passthrough = keep if keep is not None else [c for c in df.columns if c not in self.vocab]
        return df.select(*passthrough, *indicators)


def fit_one_hot(df: DataFrame, columns: list[str] = FORM_COLUMNS) -> OneHotModel:
    """Collect the distinct values of each column (a tiny vocabulary)."""
    sets = df.agg(*[F.collect_set(c).alias(c) for c in columns]).first()
    return OneHotModel({c: sorted(v for v in sets[c] if v is not None) for c in columns})


def one_hot_form(features: DataFrame) -> DataFrame:
    """The six form columns as 0/1 indicators, none dropped."""
    return fit_one_hot(features).transform(features, keep=KEY)


def design_matrix(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """The model inputs: 4 z-scores then the form indicators, plus the label.

    Returns the DataFrame and the feature names in design order.
    """
    z = fit_zscore(features)
    hot = fit_one_hot(features)
    scaled = z.transform(features)
    out = hot.transform(scaled, keep=[*KEY, *NUMERIC_COLUMNS, "label"])
    names = NUMERIC_COLUMNS + hot.output_columns
    return out.select(*KEY, *names, "label"), names


def split_hash(seed: int) -> F.Column:
    """Lower-case hex md5 of 'seed:league_id:season:row_no'."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("league_id").cast("string"),
                             F.col("season"), F.col("row_no").cast("string")))


def test_quotas(class_counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Test rows per class: floor shares of ceil(share·n), remainder by largest fraction."""
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    total = math.ceil(round(test_share * n, 9))
    quotas = {c: (total * k) // n for c, k in class_counts.items()}
    left = total - sum(quotas.values())
    by_fraction = sorted(class_counts, key=lambda c: (-((total * class_counts[c]) % n), -class_counts[c], c))
    for c in by_fraction[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(design: DataFrame, seed: int = 2, test_share: float = 0.3,
                     label: str = "label", keep: list[str] | None = None) -> DataFrame:
    """Exact-size, class-preserving, partitioning-independent train/test split.

    Within a class, rows are ordered by the md5 of their key and the first
    ``quota`` rows are test. The order is found without a global sort: rows are
    counted by the first digits of the hash, which tells each class the range
    that holds its boundary. That range is counted again by further digits until
    at most ``RANKED_ROWS`` rows of a class are left in it, and only these are ranked.
    """
    carried = [c for c in (keep or []) if c not in (*KEY, label)]
    hashed = design.select(*KEY, label, *carried, split_hash(seed).alias("_h"))

    def counted(rows: DataFrame, digits: int) -> dict[int, list[tuple[str, int]]]:
        found: dict[int, list[tuple[str, int]]] = {}
        for row in rows.groupBy(label, F.substring("_h", 1, digits).alias("_b")).count().collect():
            found.setdefault(row[label], []).append((row["_b"], row["count"]))
        return found

    digits, rows = COUNTED_DIGITS, hashed
    needed: dict[int, int] | None = None
    boundary: dict[int, str] = {}
    while rows is not None:
        ranges = counted(rows, digits)
        if needed is None:
            needed = test_quotas({c: sum(n for _, n in items) for c, items in ranges.items()}, test_share)
        wide = None
        for c, items in ranges.items():
            for start, size in sorted(items):
                if needed[c] <= size:
                    boundary[c] = start
                    if size > RANKED_ROWS and digits < HASH_DIGITS:
                        part = (F.col(label) == c) & F.col("_h").startswith(start)
                        wide = part if wide is None else wide | part
                    break
                needed[c] -= size
        digits = min(digits + COUNTED_DIGITS, HASH_DIGITS)
        rows = None if wide is None else hashed.where(wide)
    if not boundary:
        return hashed.select(*KEY, label, *carried, F.lit("train").alias("split"))
    below, at, need = F.lit(False), F.lit(False), F.lit(0)
    for c, start in boundary.items():
        own = F.col(label) == c
        below = below | (own & (F.substring("_h", 1, len(start)) < start))
        at = at | (own & F.col("_h").startswith(start))
        need = F.when(own, F.lit(needed[c])).otherwise(need)
    settled = hashed.where(~at).select(
        *KEY, label, *carried, F.when(below, "test").otherwise("train").alias("split"))
    order = Window.partitionBy(label).orderBy("_h", *KEY)
    edge = (hashed.where(at).withColumn("_r", F.row_number().over(order))
            .select(*KEY, label, *carried,
                    F.when(F.col("_r") <= need, "test").otherwise("train").alias("split")))
    return settled.unionByName(edge)

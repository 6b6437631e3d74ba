"""Quality rules whose cutoffs keep a guaranteed share of good documents.

Fixed rules drop texts that are too short or mostly repetition. Beyond them,
four measures (symbols, repeated lines, repeated phrases, word length) reject
documents above a cutoff. Cutoffs are learned from labelled documents for each
stratum, such as a language. An exact binomial test says how many of a stratum's
good labelled documents all measures together may use up. In a fixed order, each
measure is tightened from lenient to strict until its share of them is used up;
what it leaves goes to the next. The choice looks only at good documents already
used up, so one test covers all measures, and the error level is divided by the
number of strata alone. Strata with too few labelled documents for any guarantee
reject nothing beyond the fixed rules.

Where a stratum has documents labelled bad, its cutoffs are then relaxed as far
as they still catch the same ones, so no good document is lost for nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from touchline.llm.tables import stored

SEPARATORS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Grid steps of the cutoffs for each measure; every grid has GRID steps. Symbols come
#: first, as no fixed rule looks at them: few labels may not suffice for all measures.
MEASURES = {"symbol_rate": 0.01, "dup_line_share": 0.005, "repeat_share": 0.005, "word_length": 0.1}
GRID = 200
#: Values this little above a cutoff are kept; it takes up rounding.
MARGIN = 1e-9


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words that stand in a three-word window found twice or more."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - 2),
                          lambda i: F.xxhash64(*(F.element_at(words, i + k) for k in range(3))))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(placed, lambda s: F.filter(s, lambda x, j: (
            F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)))))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda i, j: F.least(F.coalesce(F.get(p, j + 1) - i, F.lit(3)), F.lit(3))),
            F.lit(0), lambda total, width: total + width))

    return F.when(F.size(words) < 3, 0).otherwise(_let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))))


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and, for each text, the counts that the rules use; null texts have no words."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SEPARATORS, "") != "")
    return docs.select(
        *keep, _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                              _repeated_words(w).cast("long").alias("n_repeat_words"))).alias("words"),
        F.length(F.translate(text, SEPARATORS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(lines).alias("n_lines"),
    ).select(*keep, "words.n_words", "word_chars", "n_symbols", "n_dup_lines", "words.n_repeat_words", "n_lines")


def _measures() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"word_length": F.col("word_chars") / words, "symbol_rate": F.col("n_symbols") / words,
            "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / words}


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, moved up by eight for small n."""
    x = n + 9.0
    series = ((x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x)
              + 1 / (1260 * x * x * x * x * x))
    return series - F.log(reduce(lambda a, b: a * b, [n + float(k) for k in range(1, 9)]))


def binomial_tail(count: Column, total: Column, rate: float) -> Column:
    """P(X <= count) for X ~ Binomial(total, rate), where count is below the mean; else 1.

    Terms are summed downwards from the largest. Those left out lie over 40
    standard deviations below and vanish in double precision.
    """
    first = F.exp(_log_factorial(total) - _log_factorial(count) - _log_factorial(total - count)
                  + count * F.log(F.lit(rate)) + (total - count) * F.log(F.lit(1 - rate)))
    terms = F.least(count, F.ceil(40 * F.sqrt(total * rate) + 100))
    state = F.struct(first.alias("term"), first.alias("sum"), count.cast("double").alias("k"))

    def step(s: Column, _: Column) -> Column:
        term = s["term"] * s["k"] * (1 - rate) / ((total - s["k"] + 1) * rate)
        return F.struct(term.alias("term"), (s["sum"] + term).alias("sum"), (s["k"] - 1).alias("k"))

    tail = F.aggregate(F.sequence(F.lit(0), terms), state,
                       lambda s, i: F.when((i < terms) & (s["k"] > 0), step(s, i)).otherwise(s), lambda s: s["sum"])
    return F.when(count < total * rate, tail).otherwise(1.0)


def most_used(total: Column, rate: float, level: float) -> Column:
    """The largest k with P(X < k) <= level for X ~ Binomial(total, rate), found by bisection."""
    def halve(s: Column, _: Column) -> Column:
        middle = F.floor((s["low"] + s["high"]) / 2)
        fits = binomial_tail(middle - 1, total, rate) <= level
        return F.when(s["high"] - s["low"] <= 1, s).when(fits, F.struct(middle.alias("low"), s["high"].alias("high"))).otherwise(
            F.struct(s["low"].alias("low"), middle.alias("high")))

    ends = F.struct(F.lit(0).cast("long").alias("low"), (F.ceil(total * rate) + 1).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), ends, halve, lambda s: s["low"])


def _steps() -> dict[str, Column]:
    """For each measure, the lowest grid step that keeps a document."""
    return {m: F.least(F.ceil((v - MARGIN) / MEASURES[m]), F.lit(GRID + 1)) for m, v in _measures().items()}


def learn_cutoffs(counts: DataFrame, labels: DataFrame, stratum: str, max_false_rejects: float, error: float) -> DataFrame:
    """The strictest accepted grid step of each measure, null for none: ``stratum`` and a column for each measure.

    ``labels`` marks good documents with ``quality`` 1. At most
    ``max_false_rejects`` of a stratum's good documents are rejected by all
    measures together, except with probability ``error`` for any stratum.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    values = F.array(*(F.struct(F.lit(m).alias("measure"), step.alias("step")) for m, step in _steps().items()))
    histogram = (counts.join(good, "doc_id").select(F.col(stratum).alias("stratum"), F.explode(values).alias("value"))
                 .groupBy("stratum", "value.measure", "value.step").count())
    above = Window.partitionBy("stratum", "measure").orderBy(F.col("step").desc())
    strata = counts.select(F.coalesce(F.countDistinct(stratum), F.lit(0)) + 1).first()[0]
    limits = (histogram.withColumn("reached", F.sum("count").over(above))
              .groupBy("stratum", "measure").agg(F.sum("count").alias("total"), F.collect_list(F.struct("step", "reached")).alias("steps"))
              .groupBy("stratum").agg(F.max("total").alias("total"), F.map_from_entries(F.collect_list(F.struct("measure", "steps"))).alias("steps"))
              .withColumn("left", most_used(F.col("total"), max_false_rejects, error / strata)))
    for others, measure in zip(range(len(MEASURES), 0, -1), MEASURES, strict=True):
        share, steps = F.ceil(F.col("left") / others), F.element_at("steps", F.lit(measure))
        # Good documents above zero. If they are fewer than the share, even the strictest step is accepted.
        positive = F.coalesce(F.array_max(F.transform(F.filter(steps, lambda s: s["step"] > 0), lambda s: s["reached"])), F.lit(0))
        last = F.array_max(F.filter(steps, lambda s: s["reached"] >= share))["step"]
        step = F.when(positive < share, 0).when((share > 0) & (last <= GRID), last)
        limits = limits.withColumns({measure: step, "left": F.col("left") - F.least(positive, share)})
    return limits.select("stratum", *MEASURES)


def relax_cutoffs(limits: DataFrame, counts: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """The most lenient ``limits`` that catch the same documents with ``quality`` 0.

    Documents that fail the fixed rules need no cutoff, and each other one only
    that of the first measure that catches it. Strata without any bad label
    keep their cutoffs.
    """
    bad = labels.where("quality = 0").select("doc_id").distinct()
    found = (counts.join(bad, "doc_id").select(F.col(stratum).alias("bad_stratum"), _fails_fixed_rules().alias("failed"),
                                               F.struct(*(step.alias(m) for m, step in _steps().items())).alias("steps"))
             .join(limits, F.col("bad_stratum").eqNullSafe(F.col("stratum"))))
    first = F.coalesce(*(F.when(~F.col("failed") & (F.col("steps")[m] > F.col(m)), F.lit(m)) for m in MEASURES))
    needed = found.withColumn("first", first).groupBy("bad_stratum").agg(
        *(F.min(F.when(F.col("first") == m, F.col("steps")[m] - 1)).alias(f"needed_{m}") for m in MEASURES), F.lit(True).alias("known"))
    return (limits.join(needed, F.col("stratum").eqNullSafe(F.col("bad_stratum")), "left")
            .select("stratum", *(F.when(F.col("known"), F.col(f"needed_{m}")).otherwise(F.col(m)).alias(m) for m in MEASURES)))


def _fails_fixed_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge_quality(docs: DataFrame, labels: DataFrame, *, stratum: str = "lang", max_false_rejects: float = 0.02,
                  error: float = 0.1, keep: list[str] | None = None) -> DataFrame:
    """Judge every row of ``docs``: its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words or with over half of their words
    in repeated three-word phrases; null texts fail too. ``keep`` names columns
    of ``docs`` to return besides, ``doc_id`` by default.
    """
    keep = keep or ["doc_id"]
    counts = stored(text_counts(docs, list(dict.fromkeys([*keep, "doc_id", stratum]))), "quality-counts")
    limits = stored(learn_cutoffs(counts, labels, stratum, max_false_rejects, error), "quality-limits")
    # Written first, the few cutoffs have a known size, so the join needn't deal whole documents by stratum.
    limits = stored(relax_cutoffs(limits, counts, labels, stratum), "quality-limits")
    limits = limits.select(F.col("stratum").alias("limit_stratum"), F.struct(*MEASURES).alias("limits"))
    judged = counts.join(limits, F.col(stratum).eqNullSafe(F.col("limit_stratum")), "left")
    over = reduce(lambda a, b: a | b, (F.coalesce(step > F.col("limits")[m], F.lit(False)) for m, step in _steps().items()))
    failed = _fails_fixed_rules()
    return judged.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~over).alias("kept"))

"""Toxicity by a weighted lexicon of word stems.

Texts are folded first: lower case, look-alike letters of other scripts to Latin
ones, digits and signs that stand for letters to those letters. An Aho-Corasick
automaton then finds all stems in one pass, wherever a word begins with one. Hits
inside an exception phrase don't count. The summed weights are scaled by text
length and mapped to a probability by logistic regression.

The lexicon is learned from labelled documents. A stem's evidence is the number of
different words that follow it in toxic and in other texts, so many copies of one
text count as one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from touchline.llm.tables import stored
from touchline.llm.text_batches import text_slices

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {"а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p", "с": "c",
              "т": "t", "у": "y", "х": "x", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
              "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}
#: Digits and signs written for letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Harmless phrases with words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bag", "idiot proof", "idiot-proof", "clown fish", "loser bracket", "pathetic fallacy")

STEM_LENGTHS = (4, 12)
MAX_STEMS = 5000
MIN_RATIO = 20.0
MIN_EVIDENCE = 40.0


class ToxicityModel(NamedTuple):
    """Stems with their weights, harmless phrases, and the offset and slope of the probability."""

    stems: dict[str, float]
    exceptions: tuple[str, ...]
    offset: float
    slope: float


def fold_text(text: str) -> str:
    """Lower case with look-alike letters and stand-in signs replaced."""
    return text.lower().translate(str.maketrans(LOOKALIKES | STAND_INS))


def _automaton(model: ToxicityModel) -> ahocorasick.Automaton | None:
    if not model.stems:
        return None
    found = ahocorasick.Automaton()
    for stem, weight in model.stems.items():
        found.add_word(stem, (len(stem), weight))
    for phrase in model.exceptions:
        found.add_word(fold_text(phrase), (len(phrase), None))
    found.make_automaton()
    return found


def toxic_density(text: str, automaton: ahocorasick.Automaton | None) -> float:
    """Weight of the stems in a text against the logarithm of its length in words."""
    if automaton is None or not text:
        return 0.0
    folded = fold_text(text)
    hits: dict[int, tuple[int, float]] = {}
    harmless: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if start and folded[start - 1].isalpha():
            continue
        if weight is None:
            harmless.append((start, end))
        elif weight > hits.get(start, (0, 0.0))[1]:
            hits[start] = (end, weight)
    harmless.sort()
    reach = list(accumulate((end for _, end in harmless), max))
    total = 0.0
    for start, (end, weight) in hits.items():
        before = bisect_right(harmless, (start, len(folded)))
        if not before or reach[before - 1] < end:
            total += weight
    return total / np.log2(64 + folded.count(" ")) if total else 0.0


def choose_stems(evidence: list[tuple[str, int, int]], toxic_total: int, other_total: int) -> dict[str, float]:
    """Weights of the stems that stand for toxic texts.

    ``evidence`` holds stems with their numbers of contexts in toxic and other
    texts. Of nested stems with about the same evidence the longest is the word's
    own stem; longer ones with less evidence are its forms and are covered by it.
    """
    toxic = {stem: t for stem, t, _ in evidence}
    longer: dict[str, int] = {}
    for stem, t in toxic.items():
        longer[stem[:-1]] = max(longer.get(stem[:-1], 0), t)
    weights: dict[str, float] = {}
    for stem, t, n in sorted(evidence):
        if longer.get(stem, 0) < 0.9 * t and not any(stem[:k] in weights for k in range(1, len(stem))):
            weights[stem] = float(np.log((t + 0.5) / (toxic_total + 1)) - np.log((n + 0.5) / (other_total + 1)))
    return weights


def fit_logistic(x: np.ndarray, y: np.ndarray, turns: int = 50) -> tuple[float, float]:
    """Offset and slope of a lightly penalised logistic regression on one value."""
    design, weights = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(turns):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (chance - y) + 1e-2 * weights
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, sample: int = 10_000, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn the lexicon and the probability from training rows with a ``toxic`` label.

    About ``sample`` labelled rows are used, chosen by the hash of their id.
    Without any toxic row the lexicon is empty and every score 0.
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = sample / max(1, marked.count())
    marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6 < share)
    chosen = stored(docs.where("text is not null").select("doc_id", "text").join(marked, "doc_id").select("text", "toxic"),
                    "toxicity-sample")

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile(r"[^\W\d_]+")
        for batch in batches:
            for part in text_slices(batch):
                pairs = set()
                for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                    words = word.findall(fold_text(text))
                    pairs.update((w, after, toxic) for w, after in zip(words, [*words[1:], ""], strict=True)
                                 if len(w) >= STEM_LENGTHS[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p[k] for p in pairs], kind) for k, kind in enumerate((pa.string(), pa.string(), pa.int32()))],
                    names=["word", "after", "toxic"])

    words = stored(chosen.mapInArrow(contexts, "word string, after string, toxic int").distinct()
                   .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("n")), "toxicity-words")
    toxic_total, other_total = words.agg(F.coalesce(F.sum("t"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not toxic_total or not other_total:
        return ToxicityModel({}, exceptions, -50.0, 0.0)
    lengths = F.sequence(F.lit(STEM_LENGTHS[0]), F.least(F.length("word"), F.lit(STEM_LENGTHS[1])))
    stems = (words.withColumn("length", F.explode(lengths)).groupBy(F.substring("word", F.lit(1), F.col("length")).alias("stem"))
             .agg(F.sum("t").alias("t"), F.sum("n").alias("n")).where("t > 0"))
    share_toxic = toxic_total / (toxic_total + other_total)
    t, n = F.col("t"), F.col("n")
    surprise = 2 * (t * F.log(t / ((t + n) * share_toxic)) + F.when(n > 0, n * F.log(n / ((t + n) * (1 - share_toxic)))).otherwise(0))
    ratio = (t / toxic_total) / ((n + 0.5) / other_total)
    strong = stems.where((surprise > MIN_EVIDENCE) & (ratio > MIN_RATIO)).orderBy(t.desc(), "stem").limit(MAX_STEMS).collect()
    model = ToxicityModel(choose_stems([tuple(r) for r in strong], toxic_total, other_total), exceptions, 0.0, 1.0)

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(model)
        for batch in batches:
            values = [toxic_density(text.as_py(), automaton) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.float64()), batch.column("toxic")], names=["density", "toxic"])

    pairs = np.array([tuple(r) for r in chosen.mapInArrow(densities, "density double, toxic int").collect()], float)
    offset, slope = fit_logistic(pairs[:, 0], (pairs[:, 1] > 0).astype(float))
    return model._replace(offset=offset, slope=slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, keep: list[str]) -> DataFrame:
    """Score every row's whole ``text``: the columns in ``keep``, ``score`` and ``predicted``.

    Null and empty texts have no hits and get the score of a text without any.
    """
    @F.arrow_udf("double")
    def density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton(model)
        for texts in batches:
            yield pa.array([toxic_density(text.as_py() or "", automaton) for text in texts], pa.float64())

    # Only the text goes to Python; all other columns wait in the JVM.
    chance = 1 / (1 + F.exp(-(model.offset + model.slope * F.col("density"))))
    return (docs.select(F.struct(*keep).alias("kept"), density("text").alias("density"))
            .select("kept.*", chance.alias("score"), (chance >= 0.5).cast("int").alias("predicted")))

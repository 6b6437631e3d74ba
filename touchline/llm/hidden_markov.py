"""Hidden Markov language model over whole texts.

Latent states are trained with the Baum-Welch method: every task sums the expected
state, transition and emission counts of its texts, and Spark adds them up. The
alphabet is bounded: the most frequent words are symbols of their own, all others
share symbols by their endings, and a word's probability within such a class comes
from its smoothed count. A text's likelihood is computed exactly with the scaled
forward recursion over all of its words and one end token.

Word counts cover all training texts. The most frequent words are sent to all tasks as
a table of bounded size; the others find their counts by an equi-join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from touchline.llm.tables import stored
from touchline.llm.text_batches import split_words, text_slices

STATES = 8
FREQUENT_WORDS = 200_000
OWN_SYMBOLS = 3000
ENDINGS = 1000
SYMBOLS = OWN_SYMBOLS + ENDINGS + 1
END_SYMBOL = SYMBOLS - 1
END_WORD = 0
WINDOW = 256
GROUP_TOKENS = 1_000_000


class States(NamedTuple):
    """Probabilities of the first state, of any state, of transitions, and of symbols (one row per symbol)."""

    first: np.ndarray
    usual: np.ndarray
    moves: np.ndarray
    symbols: np.ndarray


def _endings(words) -> np.ndarray:
    """Class of each word by its last three bytes."""
    raw, code = np.concatenate((np.zeros(2, np.uint8), words.raw)), np.zeros(len(words.end), np.uint32)
    fold = np.arange(256, dtype=np.uint32)
    fold[65:91] += 32
    for back in range(3):
        here = words.end + 1 - back
        code = code * np.uint32(0x01000193) ^ np.where(here - 2 >= words.start, fold[raw[here]], 0)
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(12)).astype(np.int64) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """Count of each word over all texts: ``word`` (hash, 0 for the end token), ``ending``, ``n``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=16 << 20):
                words = split_words(part.column("text"))
                known, first, n = np.unique(words.hash, return_index=True, return_counts=True)
                ending = _endings(words)[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(known.view(np.int64), END_WORD)), pa.array(np.append(ending, -1).astype(np.int32)),
                     pa.array(np.append(n, len(part)).astype(np.int64))], names=["word", "ending", "n"])

    return (docs.select("text").mapInArrow(counted, "word long, ending int, n long")
            .groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")))


class _Lookup:
    """Finds 64-bit hashes in a sorted table by their leading bits."""

    def __init__(self, keys: np.ndarray):
        self.starts = np.searchsorted(keys >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64))
        self.depth = int(np.diff(self.starts).max()) if len(keys) else 0
        self.keys = np.append(keys, np.zeros(self.depth + 1, np.uint64))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        place, found = self.starts[(hashes >> np.uint64(44)).astype(np.int64)], np.full(len(hashes), -1)
        for step in range(self.depth):
            hit = self.keys[place + step] == hashes
            found[hit] = place[hit] + step
        return found


def _windows(texts: list[np.ndarray], size: int | None) -> tuple[list[np.ndarray], np.ndarray]:
    """Texts cut into windows, longest first, and whether each begins its text."""
    parts = [(t[i:i + size] if size else t, i == 0) for t in texts for i in range(0, len(t), size or len(t) or 1)]
    parts.sort(key=lambda p: -len(p[0]))
    return [p for p, _ in parts], np.array([begins for _, begins in parts], bool)


def _by_time(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all parts by position, and how many parts reach each position; parts are sorted by length."""
    sizes = np.array([len(p) for p in parts])
    reach = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    offsets = np.concatenate(([0], np.cumsum(reach)))
    out = np.empty(offsets[-1], np.int64)
    for row, part in enumerate(parts):
        out[offsets[:len(part)] + row] = part
    return out, offsets


def log_likelihoods(model: States, texts: list[np.ndarray]) -> np.ndarray:
    """Exact log10 likelihood of each symbol sequence by the scaled forward recursion."""
    result = np.zeros(len(texts))
    order = [i for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])) if len(texts[i])]
    if not order:
        return result
    symbols, offsets = _by_time([texts[i] for i in order])
    state, total = np.tile(model.first, (len(order), 1)), np.zeros(len(order))
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        state = (state if a == 0 else state[:b - a] @ model.moves) * model.symbols[symbols[a:b]]
        scale = state.sum(axis=1)
        total[:b - a] += np.log10(scale)
        state /= scale[:, None]
    result[order] = total
    return result


def expected_counts(model: States, texts: list[np.ndarray]) -> np.ndarray:
    """Expected counts of first states, states, transitions and emissions, one after another in one array.

    Long texts are cut into windows, so that many of them advance together.
    """
    k = len(model.first)
    parts, begins = _windows(texts, WINDOW)
    if not parts:
        return np.zeros(2 * k + k * k + SYMBOLS * k)
    symbols, offsets = _by_time(parts)
    emitted = model.symbols[symbols]
    ahead, scales = np.empty_like(emitted), np.empty(len(symbols))
    steps = list(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
    state = np.where(begins[:, None], model.first, model.usual)
    for a, b in steps:
        state = (state if a == 0 else state[:b - a] @ model.moves) * emitted[a:b]
        scales[a:b] = state.sum(axis=1)
        state /= scales[a:b, None]
        ahead[a:b] = state
    moves, behind = np.zeros((k, k)), np.ones((0, k))
    shares = np.empty_like(emitted)
    for t in range(len(steps) - 1, -1, -1):
        a, b = steps[t]
        behind = np.concatenate((behind, np.ones((b - a - len(behind), k))))
        shares[a:b] = ahead[a:b] * behind
        if t:
            after = emitted[a:b] * behind / scales[a:b, None]
            before = steps[t - 1][0]
            moves += ahead[before:before + b - a].T @ after
            behind = after @ model.moves.T
    emissions = np.stack([np.bincount(symbols, weights=shares[:, i], minlength=SYMBOLS) for i in range(k)], axis=1)
    first = shares[:len(parts)][begins].sum(axis=0)
    return np.concatenate((first, shares.sum(axis=0), (moves * model.moves).ravel(), emissions.ravel()))


def maximised(counts: np.ndarray, usual_symbols: np.ndarray, states: int) -> States:
    """Probabilities from expected counts, drawn a little towards the overall ones so that none is zero."""
    first, usual, moves, symbols = np.split(counts, np.cumsum([states, states, states * states]))
    moves, symbols = moves.reshape(states, states) + 1.0, symbols.reshape(SYMBOLS, states) + 100.0 * usual_symbols[:, None]
    return States((first + 1) / (first + 1).sum(), (usual + 1) / (usual + 1).sum(),
                  moves / moves.sum(axis=1, keepdims=True), symbols / symbols.sum(axis=0))


def train_states(texts: DataFrame, usual_symbols: np.ndarray, *, states: int = STATES, sample: int = 1500,
                 warm_turns: int = 25, full_turns: int = 2) -> States:
    """Train on the ``symbols`` of all rows; turns over a bounded sample of about ``sample`` rows come first."""
    share = sample / max(1, texts.count())
    picked = texts.where(F.pmod(F.xxhash64("symbols"), F.lit(1_000_000)) / 1e6 < share).select("symbols").collect()
    picked = [np.frombuffer(r.symbols, np.uint16) for r in picked]
    noise = np.random.default_rng(7).uniform(0.5, 1.5, (SYMBOLS, states)) * usual_symbols[:, None]
    model = States(np.full(states, 1 / states), np.full(states, 1 / states),
                   np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), noise / noise.sum(axis=0))
    for _ in range(warm_turns if picked else 0):
        model = maximised(expected_counts(model, picked), usual_symbols, states)

    for _ in range(full_turns):
        given = tuple(model)

        def summed(batches: Iterator[pa.RecordBatch], given: tuple = given) -> Iterator[pa.RecordBatch]:
            total = 0
            for group in _groups(batches):
                total = total + expected_counts(States(*given), [np.frombuffer(s.as_buffer(), np.uint16) for s in group.column("symbols")])
            if not isinstance(total, int):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

        parts = (texts.select("symbols").mapInArrow(summed, "place long, value double")
                 .groupBy("place").agg(F.sum("value").alias("value")).toPandas())
        counts = np.zeros(2 * states + states * states + SYMBOLS * states)
        counts[parts["place"]] = parts["value"]
        model = maximised(counts, usual_symbols, states)
    return model


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into groups of about ``GROUP_TOKENS`` tokens."""
    for batch in batches:
        yield from text_slices(batch, "symbols", 2 * GROUP_TOKENS)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score the whole ``text`` of every row of ``docs`` with a model of the rows not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (smoothed single-word probabilities) and ``score`` (the model), both as log10
    probabilities. Null texts count as empty and consist of the end alone.
    Without training rows all words are unknown.
    """
    docs = docs.select("doc_id", "held_out", "text")
    counts = stored(count_words(docs.where("not held_out")), "model-words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The lowest count whose words, with all more frequent ones, fit the table.
    levels = sorted(counts.where("n > 1").groupBy(F.floor(F.log2("n") * 8).alias("level")).count().collect(), reverse=True)
    room, lowest = FREQUENT_WORDS, float("inf")
    for level, n in levels:
        room -= n
        if room < 0:
            break
        lowest = level
    frequent = counts.where((F.col("n") > 1) & (F.floor(F.log2("n") * 8) >= F.lit(lowest)) & (F.col("word") != END_WORD)).toPandas()
    frequent = frequent.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    frequent["own"] = np.arange(len(frequent)) < OWN_SYMBOLS
    frequent["symbol"] = np.where(frequent["own"], np.arange(len(frequent)), OWN_SYMBOLS + frequent["ending"])
    own = frequent[frequent["own"]]
    classes = counts.where("ending >= 0").groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    size = np.zeros((ENDINGS, 2))
    size[classes["ending"]] = classes[["n", "words"]]
    np.subtract.at(size, own["ending"].to_numpy(), np.stack([own["n"], np.ones(len(own))], axis=1))
    rest = size[:, 0] + 0.5 * (size[:, 1] + 1)
    ends = counts.where(F.col("word") == END_WORD).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    usual = np.zeros(SYMBOLS)
    usual[:len(own)], usual[OWN_SYMBOLS:END_SYMBOL], usual[END_SYMBOL] = own["n"], rest, ends + 0.5
    usual = np.maximum(usual, 1e-3) / np.maximum(usual, 1e-3).sum()

    frequent = frequent.assign(key=frequent["word"].to_numpy().view(np.uint64)).sort_values("key")
    table = docs.sparkSession.sparkContext.broadcast((
        frequent["key"].to_numpy(), np.log10(frequent["n"].to_numpy() + 0.5), frequent["symbol"].to_numpy()))
    class_cost, end_cost = np.log10(rest), float(np.log10(ends + 0.5))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs, symbols = table.value
        lookup, logs, symbols = _Lookup(keys), np.append(logs, 0.0), np.append(symbols, -1)
        for batch in batches:
            for part in text_slices(batch):
                words, n = split_words(part.column("text")), len(part)
                at = lookup.find(words.hash)
                symbol = symbols[at]
                symbol[at < 0] = OWN_SYMBOLS + _endings(words)[at < 0]
                cost, shared = logs[at], symbol >= OWN_SYMBOLS
                inside = np.where(shared, cost - class_cost[np.where(shared, symbol - OWN_SYMBOLS, 0)], 0.0)
                size = np.bincount(words.row, minlength=n)
                cuts = np.concatenate(([0], np.cumsum(size)))
                rare = np.flatnonzero(at < 0)
                rare_cuts = np.searchsorted(rare, cuts).astype(np.int32)
                packed = np.insert(symbol, cuts[1:], END_SYMBOL).astype(np.uint16)
                places = cuts + np.arange(n + 1)
                sums = [np.bincount(words.row, weights=w, minlength=n) for w in (at >= 0, cost, inside)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array((size + 1).astype(np.int64)),
                     pa.array(sums[0].astype(np.int64) + int(ends > 0)), pa.array(sums[1] + end_cost), pa.array(sums[2]),
                     pa.array([packed[a:b].tobytes() for a, b in zip(places[:-1], places[1:], strict=True)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(rare_cuts), pa.array(words.hash[rare].view(np.int64)))],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "base", "inside", "symbols", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.mapInArrow(encoded, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, inside double, "
                                     "symbols binary, rare array<long>")
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "model-texts")
    model = tuple(train_states(texts.where("not held_out"), usual))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_slices(batch, "symbols", 8 * GROUP_TOKENS):
                values = log_likelihoods(States(*model), [np.frombuffer(s.as_buffer(), np.uint16) for s in group.column("symbols")])
                yield pa.RecordBatch.from_arrays([*group.columns[:-1], pa.array(values)], names=[*group.schema.names[:-1], "path"])

    plain = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "inside"]
    paths = texts.select(*plain, "symbols").mapInArrow(
        scored, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, inside double, path double")
    rare = (texts.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left").groupBy("row")
            .agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_cost")))
    cost = F.coalesce("rare_cost", F.lit(0.0))
    scale = float(np.log10(total + 0.5 * (distinct + 1)))
    return paths.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + cost - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("path") + F.col("inside") + cost).alias("score"))

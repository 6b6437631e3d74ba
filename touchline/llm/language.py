"""Language identification by nearest centroid.

Texts become TF-IDF vectors of hashed letter trigrams, scaled to length one. Each
language has several centroids, found by clustering its training vectors on the
unit sphere, since a language is written in more than one style. A text gets the
language of the centroid with the highest cosine. It is marked as rejected if it
lies further from that centroid than nearly all of the centroid's own texts did.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from touchline.llm.tables import stored
from touchline.llm.text_batches import text_bytes, text_slices

BUCKETS = 4096
UNDECIDED = "und"


class LanguageModel(NamedTuple):
    """Centroids with their languages and lowest accepted cosines, and the weight of each trigram bucket."""

    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray
    idf: np.ndarray


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed byte trigrams of letters for each text; other ASCII characters count as one space."""
    raw, bounds = text_bytes(texts)
    fold = np.arange(256, dtype=np.uint32)
    fold[:128] = 32
    fold[97:123] = fold[65:91] = np.arange(97, 123)
    code = fold[raw]
    if len(raw) > 1:  # accented capitals of Latin-1 differ from small letters in one bit of the second byte
        code[1:][(raw[:-1] == 0xC3) & (raw[1:] < 0x9F)] += 0x20
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    if len(raw) < 3:
        return counts
    gram = (code[:-2] * np.uint32(0x9E3779B1)) ^ (code[1:-1] * np.uint32(0x85EBCA77)) ^ (code[2:] * np.uint32(0xC2B2AE3D))
    bucket = ((gram * np.uint32(0x27D4EB2F)) >> np.uint32(20)).astype(np.int64)
    useful = (code[1:-1] != 32) | ((code[:-2] != 32) & (code[2:] != 32))
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if b - a > 2:
            counts[i] = np.bincount(bucket[a:b - 2][useful[a:b - 2]], minlength=BUCKETS)
    return counts


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    scaled = np.log1p(counts) * idf
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12)


def cluster_on_sphere(vectors: np.ndarray, clusters: int, turns: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids and each vector's cluster; starts from vectors far from those chosen before."""
    chosen, nearest = [vectors.mean(axis=0)], np.full(len(vectors), -np.inf)
    while len(chosen) <= min(clusters, len(vectors)):
        nearest = np.maximum(nearest, vectors @ chosen[-1])
        # Not the farthest of all, which would be an outlier.
        chosen.append(vectors[np.argsort(nearest, kind="stable")[len(vectors) // 20]])
    centroids = np.stack(chosen[1:])
    for _ in range(turns):
        own = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[own == k].sum(axis=0) if (own == k).any() else centroids[k] for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids, np.argmax(vectors @ centroids.T, axis=1)


def fit_languages(docs: DataFrame, *, sample: int = 1500, clusters: int = 4, reject: float = 0.002) -> LanguageModel:
    """Learn centroids from the ``text`` and ``lang`` of training rows.

    About ``sample`` rows of each language are used, chosen by the hash of their
    text, so the memory needed doesn't grow with the corpus. Rows without text
    or language are left out. ``reject`` is the share of a cluster's own
    texts that would be rejected.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    shares = usable.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share")).withColumnRenamed("lang", "known")
    chance = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000)) / 1e6
    picked = usable.join(shares, F.col("lang") == F.col("known")).where(chance < F.col("share")).select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                counts = np.minimum(trigram_counts(part.column("text")), 65535).astype(np.uint16)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([c.tobytes() for c in counts], pa.binary())],
                                                 names=["lang", "counts"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, seen = 0, np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column("counts"):
                seen += np.frombuffer(value.as_buffer(), np.uint16) > 0
                rows += 1
        yield pa.RecordBatch.from_arrays([pa.array([rows]), pa.array([seen.tobytes()], pa.binary())], names=["rows", "seen"])

    counts = stored(picked.mapInArrow(counted, "lang string, counts binary"), "language-sample")
    parts = counts.select("counts").mapInArrow(spread, "rows long, seen binary").collect()
    rows = sum(p.rows for p in parts)
    seen = sum((np.frombuffer(p.seen, np.int64) for p in parts), np.zeros(BUCKETS, np.int64))
    idf = np.log((1 + rows) / (1 + seen)).astype(np.float32) + np.float32(0.1)

    def clustered(group: pd.DataFrame) -> pd.DataFrame:
        vectors = _vectors(np.stack([np.frombuffer(c, np.uint16) for c in group["counts"]]).astype(np.float32), idf)
        centroids, own = cluster_on_sphere(vectors, clusters)
        likeness = np.einsum("ij,ij->i", vectors, centroids[own])
        made = [(group["lang"].iloc[0], centroids[k].astype(np.float32).tobytes(), float(np.quantile(likeness[own == k], reject)))
                for k in range(len(centroids)) if (own == k).any()]
        return pd.DataFrame(made, columns=["lang", "centroid", "least"])

    found = sorted(counts.groupBy("lang").applyInPandas(clustered, "lang string, centroid binary, least double").collect())
    centroids = np.stack([np.frombuffer(r.centroid, np.float32) for r in found]) if found else np.zeros((0, BUCKETS), np.float32)
    return LanguageModel([r.lang for r in found], centroids, np.array([r.least for r in found]), idf)


def detect_languages(docs: DataFrame, model: LanguageModel, *, keep: list[str]) -> DataFrame:
    """Predict the language of each row's whole ``text``.

    Returns the columns in ``keep``, ``lang_pred``, ``score`` (cosine with the
    nearest centroid, 0 to 1) and ``rejected``. Texts that are null or hold no
    letter get ``und`` and score 0, as do all texts under a model without languages.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*keep, F.when(letters, F.col("text")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    fields = [*rows.schema.fields[:-1], StructField("lang_pred", StringType()), StructField("score", DoubleType()),
              StructField("rejected", BooleanType())]

    def detected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text")
                given = np.asarray(texts.is_valid()) & bool(known.languages)
                best, score = np.zeros(len(part), int), np.zeros(len(part))
                if known.languages:
                    cosines = _vectors(trigram_counts(texts), known.idf) @ known.centroids.T
                    best = np.argmax(cosines, axis=1)
                    score = np.where(given, np.clip(cosines[np.arange(len(part)), best], 0, 1), 0).astype(float)
                names = [known.languages[k] if ok else UNDECIDED for k, ok in zip(best, given, strict=True)]
                rejected = [not ok or bool(s < known.limits[k]) for k, ok, s in zip(best, given, score, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                                                 names=[f.name for f in fields])

    return rows.mapInArrow(detected, StructType(fields))

"""From raw documents to encoded training text, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all that the stage before kept, and
returns a table that is written as Parquet before the next one starts. All but
the last return the columns of ``documents``; from the mix on, ``mix_position``
gives the order in which to train.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import byte_pairs, jobs, mixing, near_copies, quality, toxicity
from touchline.llm.tables import packed, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.judge_quality(packed(docs, "doc_id", "text", "lang"), labels, keep=["document"]).where("kept").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_toxicity(packed(docs, "text"), model, keep=["document"]).where("predicted = 0").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of all sources takes them, in its order."""
    return mixing.repeat_by_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, with their counts, digests and positions in the mix."""
    return byte_pairs.encode_documents(docs, jobs.read_tokenizer(), keep_tokens=True, keep=["doc_id", "mix_position"]).drop("decoded")


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs

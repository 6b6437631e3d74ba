"""Ready-made corpus jobs over a folder of Parquet tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from touchline.llm import byte_pairs, chats, common_lines, hidden_markov, language, mixing, near_copies, quality, toxicity, url_rules, vector_graph
from touchline.llm.tables import fold_of

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Host, path and verdict of the standing URL rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer definition in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's encoding and its decoded text."""
    return byte_pairs.encode_documents(_table(spark, folder, "documents"), read_tokenizer())


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    return mixing.mix_documents(_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word runs."""
    like = near_copies.Likeness(shingle_words=3, percent=85)
    return near_copies.link_near_copies(_table(spark, folder, "documents"), like).drop("text_hash", "group")


def drop_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of every document without the lines that ten or more share."""
    found = common_lines.drop_common_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def detect_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id")) == 0
    model = language.fit_languages(docs.where(~held_out))
    return language.detect_languages(docs.withColumn("held_out", held_out), model, keep=["doc_id", "held_out"])


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id")) == 0
    model = toxicity.fit_toxicity(docs.where(~held_out), _table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs.withColumn("held_out", held_out), model, keep=["doc_id", "held_out"])


def render_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as training text."""
    return chats.render_conversations(_table(spark, folder, "conversations"))


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings with equal labels."""
    return vector_graph.link_vectors(_table(spark, folder, "embeddings"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a model of four fifths of them."""
    docs = _table(spark, folder, "documents")
    return hidden_markov.score_texts(docs.withColumn("held_out", fold_of(F.col("doc_id")) == 1))

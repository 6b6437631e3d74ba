"""Removal of lines that many documents share, such as menus, notices and licence texts.

Every line is normalised and hashed, and the documents that hold a hash are
counted. Lines over the threshold are marked by their positions, and each
document is put together again from the positions that are left. Only hashes and
positions travel for the count and the marking; texts are shuffled once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from touchline.llm.tables import stored

SEPARATORS = " \t\n\x0b\f\r"
#: Rows of one line are dealt to this many tasks when they are marked.
SALTS = 16


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    # Within ASCII, lower() changes A-Z only; it is much faster than translate().
    folded = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    return F.btrim(folded, F.lit(SEPARATORS))


def drop_common_lines(docs: DataFrame, *, min_documents: int = 10, min_chars: int = 1, keep: list[str] | None = None) -> DataFrame:
    """Drop all lines whose normalised form stands in at least ``min_documents`` rows.

    Returns the columns in ``keep`` (``doc_id`` by default) with ``kept_text``,
    ``n_lines`` (before) and ``n_dropped``, a row for each row given. Lines with
    fewer than ``min_chars`` characters in normalised form always stay. A null or
    empty text has one empty line. Repeated rows count as documents of their own.
    """
    keep = keep or ["doc_id"]
    text = F.coalesce("text", F.lit(""))

    def hashed(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.length(key) >= min_chars, F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b")))

    lines = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.transform(F.split(text, "\n"), hashed).alias("keys")),
                   "common-line-keys")
    common = (lines.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
              .groupBy("key").count().where(F.col("count") >= min_documents)
              .select("key", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    marked = (lines.select("doc_id", "text_hash", F.posexplode("keys").alias("position", "key")).where("key is not null")
              .withColumn("salt", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SALTS)).cast("int"))
              .join(common, ["key", "salt"], "left_semi").groupBy("doc_id", "text_hash").agg(F.collect_set("position").alias("dropped")))

    rows = docs.select(F.struct(*keep).alias("kept"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), text.alias("text"))
    found = rows.join(marked, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
    split = found.select("kept", F.split("text", "\n").alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return split.select("kept.*", F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n").alias("kept_text"),
                        F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"))

"""Allow and block rules for URLs, by host and path.

Rules can number millions, so URLs aren't compared with each of them. Every URL
is expanded into the few host-suffix and path-prefix expressions that a rule
could be written as, an equi-join on the first four bytes of the expressions'
digests finds candidates, and the full digest confirms them. Among all rules
that fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

PREFIX_HEX = 8


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*(/[^?#]*)", 1)


def _folder(path: Column) -> Column:
    """The path up to and with its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, *, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains where the URL's path starts with the rule's path. Of several
    the longest wins (host and path together), then the one with the longer
    host, then ``block`` before ``allow``. URLs without a fitting rule, null
    URLs and those without ``://`` get a null ``rule`` and the ``default``
    verdict. Columns of ``pages`` with the names of the results are replaced.
    """
    rules = (rules.where(F.col("host").isNotNull() & F.col("verdict").isNotNull())
             .select(F.lower("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"),
                     F.col("verdict").alias("rule_verdict")).distinct()
             .withColumn("expression", F.concat("rule_host", F.lit("\n"), _folder(F.col("rule_path")))))
    # Expressions deeper than every rule can't match, so none are made.
    depth = rules.agg(F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
                      F.max(F.size(F.split("expression", "/"))).alias("folders")).first()
    known = rules.withColumn("digest", F.sha2("expression", 256)).withColumn("short", F.substring("digest", 1, PREFIX_HEX))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth["labels"] or 1))),
                           lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    folders = F.size(F.split("path", "/"))
    prefixes = F.transform(F.sequence(F.lit(1), F.least(folders, F.lit(depth["folders"] or 1))),
                           lambda n: F.when(n == 1, F.lit("")).otherwise(
                               F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n - 1), F.lit("/"))))
    url = F.col(url_column)
    addresses = pages.select(url_host(url).alias("host"), url_path(url).alias("path")).where("host != ''").distinct()
    asked = (addresses.withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
             .withColumn("asked_digest", F.sha2(F.concat("suffix", F.lit("\n"), "prefix"), 256))
             .withColumn("short", F.substring("asked_digest", 1, PREFIX_HEX)).drop("suffix", "prefix"))
    fitting = (asked.join(known, "short")
               .where((F.col("asked_digest") == F.col("digest")) & F.col("path").startswith(F.col("rule_path"))))
    best = fitting.groupBy("host", "path").agg(F.max(F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
        F.col("rule_verdict").alias("verdict"), F.concat("rule_host", "rule_path").alias("rule"))).alias("best"))

    kept = [c for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"}]
    own = {c: f"input_{i}" for i, c in enumerate(kept)}
    left = pages.select(*(F.col(f"`{c}`").alias(own[c]) for c in kept), url_host(url).alias("host"), url_path(url).alias("path"))
    return (left.join(best, ["host", "path"], "left")
            .select(*(F.col(own[c]).alias(c) for c in kept), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))

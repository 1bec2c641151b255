"""Verdicts for URLs: a blocked Bloom filter passes possible hits to an exact hash join."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensa.llm.bloom import bloom_filter


def with_host_and_path(urls: DataFrame, url_column: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both empty without a ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_column), F.lit(""))
    return urls.withColumns(
        {
            "host": F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase),
            "path": F.regexp_extract(url, parts, 2),
        }
    )


def judge_urls(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, listed`` for every row of ``pages(page_id, url)``.

    ``listed(host, path, verdict, is_rule)`` holds canonical URLs, each standing for itself, every URL
    below it and, with an empty or shorter host, all subdomains.  A rule decides over a plain entry,
    and of each kind the longest wins.  ``rule`` is the rule that decided, such as ``net/``; ``listed``
    is the plain entry, if one did.  URLs that nothing fits are allowed, as are null ones.

    A URL is looked up under as many keys as the list has combinations of label count and path
    length.  The Bloom filter drops nearly all keys that are not listed before the join; the join
    removes its false positives.  Equal URLs are looked up once.
    """
    listed = (
        listed.where("host IS NOT NULL AND path IS NOT NULL")
        .groupBy("host", "path", "is_rule")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", F.concat("host", "path"))
        .withColumn("hash", F.xxhash64("key"))
    )
    shapes = listed.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct()
    shapes = sorted(tuple(r) for r in shapes.collect())
    present = bloom_filter(listed, "hash")

    judged = with_host_and_path(pages.select("page_id", "url"))
    urls = judged.select("host", "path").distinct().withColumn("labels", F.split("host", r"\."))
    keys = [
        F.when(
            (F.size("labels") >= labels) & (F.length("path") >= chars),
            F.concat(
                F.array_join(F.slice("labels", F.greatest(F.size("labels") - labels, F.lit(0)) + 1, labels), "."),
                F.substring("path", 1, chars),
            ),
        )
        for labels, chars in shapes
    ]
    possible = (
        urls.select("host", "path", F.explode(F.array_compact(F.array(*keys, F.lit(None).cast("string")))).alias("key"))
        .withColumn("hash", F.xxhash64("key"))
        .where(present(F.col("hash")))
    )
    entry = F.struct("is_rule", F.length("key").alias("chars"), "key", "verdict")
    hits = (
        possible.join(listed.select("key", "is_rule", "verdict"), "key")
        .groupBy("host", "path")
        .agg(F.max(entry).alias("entry"))
    )
    return judged.join(hits, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("entry.is_rule"), F.col("entry.key")).alias("rule"),
        F.coalesce("entry.verdict", F.lit("allow")).alias("verdict"),
        F.when(~F.col("entry.is_rule"), F.col("entry.key")).alias("listed"),
    )

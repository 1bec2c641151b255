"""The operators of this package over the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.llm.benchmark_leaks import benchmark_leaks
from mensa.llm.graded_quality import GradeModel, fit_grades, grade_documents
from mensa.llm.near_duplicates import near_duplicates
from mensa.llm.packing import pack_documents
from mensa.llm.pseudonyms import pseudonymize
from mensa.llm.repeated_lines import index_lines, without_repeated_lines
from mensa.llm.rule_cascade import judge_texts
from mensa.llm.suffix_tree import score_texts
from mensa.llm.url_rules import judge_urls
from mensa.llm.warc import new_archive_path, read_archives, write_archives
from mensa.session import checkpoint_dir, run_folder

#: Host, path, verdict, and whether the entry is a rule or a plain entry of the list of unwanted sites.
URL_LIST = (
    ("net", "/", "block", True),
    ("example.net", "/en/", "allow", True),
    ("example.com", "/de/", "block", True),
    ("org", "/fr/", "allow", True),
    ("ads-track.example.com", "/", "block", False),
    ("adult-x.example.com", "/", "block", False),
    ("casino-win.example.net", "/", "block", False),
    ("cheap-pills.example.net", "/", "block", False),
    ("free-bets.example.net", "/", "block", False),
    ("spam-farm.example.org", "/", "block", False),
)

#: Key of the pseudonyms; a deployment passes its own to ``pseudonymize``.
PSEUDONYM_KEY = "mensa-documents"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, by rules for hosts and paths and a list of sites."""
    listed = spark.createDataFrame(list(URL_LIST), "host string, path string, verdict string, is_rule boolean")
    return judge_urls(_table(spark, folder, "pages"), listed)


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with personal data replaced by pseudonyms."""
    return pseudonymize(_table(spark, folder, "documents"), PSEUDONYM_KEY)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the pages as WARC archives and reports what the archives hold."""
    path = new_archive_path(checkpoint_dir(spark))
    write_archives(_table(spark, folder, "pages"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def rating_grade() -> Column:
    """0 for toxic texts, 1 for others of low quality, 2 for good ones; null without a rating."""
    return F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)


def grade_model(documents: DataFrame, labels: DataFrame) -> GradeModel:
    """The grade model fitted to the rated documents."""
    rated = documents.select("doc_id", "text").join(labels.select("doc_id", rating_grade().alias("grade")), "doc_id")
    return fit_grades(rated, grades=3)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, the probability that it is good, and whether to keep it."""
    documents = _table(spark, folder, "documents")
    graded = grade_documents(documents.select("doc_id", "text"), grade_model(documents, _table(spark, folder, "labels")))
    return graded.drop("text")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which items of the benchmark."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document's text is, learned from six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(_table(spark, folder, "documents"), held_out)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), with_ids=False)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure of each document, and whether they keep it."""
    return judge_texts(_table(spark, folder, "documents"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and the one to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document go because ten documents or more hold them, and a hash of what stays."""
    documents = _table(spark, folder, "documents")
    index = index_lines(documents, run_folder(spark, "line-index"))
    kept = without_repeated_lines(index, documents.select("doc_id", "text"))
    return kept.select(
        "doc_id",
        F.col("n_lines").cast("long").alias("n_lines"),
        F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )

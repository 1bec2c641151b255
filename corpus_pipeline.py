"""From raw documents to training sequences: grade, deduplicate, decontaminate, pseudonymize, pack.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame that is written as Parquet and
read again as the next stage's documents.  ``folder`` holds the tables ``labels`` and ``benchmark``
beside ``documents``.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.llm.benchmark_leaks import without_leaks
from mensa.llm.graded_quality import grade_documents
from mensa.llm.near_duplicates import near_duplicates
from mensa.llm.packing import pack_documents
from mensa.llm.pseudonyms import pseudonymize
from mensa.llm.queries import PSEUDONYM_KEY, grade_model
from mensa.llm.storage import saved


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the grade model finds toxic or of low quality.

    Null and empty texts are graded by the model's thresholds alone.  Repeated rows stay or go together.
    """
    model = grade_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return grade_documents(docs.select(F.struct("*").alias("row"), "text"), model).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, that of the smallest id, and all rows without id.

    Of rows without words, one of each id stays.
    """
    numbered = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.monotonically_increasing_id().alias("number"))
    rows = saved(numbered, "rows")
    groups = near_duplicates(rows, "number").withColumnRenamed("doc_id", "number")
    first = (
        rows.where("doc_id IS NOT NULL")
        .select("number", "doc_id")
        .join(groups, "number")
        .groupBy(F.expr("if(n_shingles > 0, component_id, NULL)"), F.expr("if(n_shingles > 0, NULL, doc_id)"))
        .agg(F.min(F.struct("doc_id", "number"))["number"].alias("number"))
        .select("number")
    )
    kept = first.union(rows.where("doc_id IS NULL").select("number"))
    return rows.join(kept, "number", "left_semi").select("row.*")


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark; null and empty texts hold none and stay.

    If one row of an id holds an item, all rows of that id go.
    """
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by pseudonyms; keeps every row, null and empty texts as they are."""
    return pseudonymize(docs, PSEUDONYM_KEY)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenizes the documents and places them in sequences; returns the pieces with their ids.

    A null or empty text is a lone end token.  Repeated rows are packed each time.
    """
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each result written before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Prepare a corpus for training: filter, deduplicate, decontaminate, tokenise.

``STAGES`` lists the stages in order.  Each takes the session, the documents that
its predecessor kept and the folder of tables, and returns a DataFrame; ``run``
writes each one as Parquet under the shared work folder and reads it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelspark.llm import decontamination, line_dedup, quality_rules, queries, simhash_dedup
from voxelspark.session import run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    cutoffs = quality_rules.learn_cutoffs(docs, queries.table(spark, folder, "labels"))
    return quality_rules.judge(docs, cutoffs).where("kept").select("doc.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents; of a line that ten or more of them share, only the first occurrence stays.

    A text with many copies so stays whole in the first of them.
    """
    cut = line_dedup.drop_shared_lines(docs, min_documents=10, keep_first=True)
    text = cut.select(F.col("doc").withField("text", F.col("kept_text")).alias("doc")).select("doc.*")
    return text.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else text


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the document with the least id.

    A row without an id stays only where no other row of its group has one.  Of rows that
    share the least id, one with the least text hash stays; rows that are equal in both are
    repeats, and any one of them is taken.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    found = simhash_dedup.near_duplicates(
        rows.select("key", "row.text"), id_col="key", shingle_words=3, max_distance=2)
    first = found.where("doc = component").select(F.col("doc").alias("key"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, queries.table(spark, folder, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the remaining documents, with their number and digests."""
    return queries.token_digests(docs, "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("SimHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, out = queries.table(spark, folder, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs

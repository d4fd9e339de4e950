"""The operators with their production settings, over a folder of tables.

Each function takes a Spark session and the folder, and reads whole tables.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelspark.llm import (
    byte_bpe,
    decontamination,
    line_dedup,
    pii_surrogates,
    quality_rules,
    repeated_strings,
    sharding,
    simhash_dedup,
    source_divergence,
    substring_dedup,
    toxicity,
    vector_codes,
)
from voxelspark.session import run_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that ten or more documents share."""
    cut = line_dedup.drop_shared_lines(table(spark, folder, "documents"), min_documents=10)
    return cut.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model that never sees the labels of a fifth of them."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.learn(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_ids(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id, token_ids, decoded``; the rank file is by default in ``$TOKENIZER_DIR``."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    ranks = byte_bpe.read_ranks(docs.sparkSession, path)
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("token_ids"))
    return encoded.select("*", byte_bpe.decode(F.col("token_ids"), ranks).alias("decoded"))


def token_digests(docs: DataFrame, *more: str) -> DataFrame:
    """Number of tokens and digests of each document, and ``more`` columns of ``token_ids``."""
    return token_ids(docs).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *more)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to token ids and decode them again."""
    return token_digests(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items inside documents, with up to a fifth of their words changed."""
    found = decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "word", "words", "edits")


def personal_data_surrogates(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """All documents with personal data and secrets replaced.

    Whoever knows the secret can redo the mapping.  Runs with the same one give the same
    surrogates; without one, each run draws its own and forgets it.
    """
    replaced = pii_surrogates.replace_entities(table(spark, folder, "documents"), secret or secrets.token_hex(32))
    return replaced.withColumnRenamed("doc", "doc_id")


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal row counts that hold every source in proportion."""
    return sharding.assign_shards(table(spark, folder, "documents"), shards=8).select(
        F.col("doc").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share a passage of some fifty words or more with another one."""
    return substring_dedup.repeated_passages(table(spark, folder, "documents")).withColumnRenamed("doc", "doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by rules whose cutoffs spare good ones."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    judged = quality_rules.judge(docs, quality_rules.learn_cutoffs(docs, table(spark, folder, "labels")))
    counts = [f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc.doc_id", *counts, "base_failed", "kept")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and join those that differ in at most two bits."""
    found = simhash_dedup.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return found.select(
        F.col("doc").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of eight bytes for all vectors, with the error of each and of all under its label."""
    vectors, out = table(spark, folder, "embeddings"), f"{run_folder(spark, 'vector_codes')}/codes"
    books = vector_codes.learn_codebooks(vectors, parts=8, entries=16, rounds=6, scale=4096)
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    hex_codes = F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    vector_codes.encode(vectors, books).select("row.vec_id", "row.label", hex_codes.alias("code"), "error").write.parquet(out)
    codes = spark.read.parquet(out)
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What sets every source of the documents apart from the others in its language."""
    return source_divergence.audit_sources(table(spark, folder, "documents"), min_documents=3, top_terms=200)


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without strings of 200 bytes that also start anywhere else."""
    cut = repeated_strings.remove_repeated_strings(table(spark, folder, "documents"), length=200, keep_first=False)
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""The corpus operators on the tables of a data folder, with their production settings.

Each function takes (spark, folder) and returns one row for each row of its table.
Long texts stand in the result as SHA-256 digests, so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import (byte_bpe, embeddings, host_quality, mixing, secrets, simhash, substrings, suffix_repeats,
                            target_sampling, token_alignment, toxicity)

HOLDOUT_PARTS = 5


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def is_held_out(id_column: str = "doc_id") -> Column:
    """A fixed fifth of all documents whose labels no model may see."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % HOLDOUT_PARTS == 0


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.95 or more to each other, grouped."""
    return embeddings.near_duplicates(read(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document, with its own and its host's verdict."""
    return host_quality.judge_quality(read(spark, folder, "documents"))


def toxicity_model(docs: DataFrame, spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The model learnt from the labels that aren't held out."""
    return toxicity.train(docs, read(spark, folder, "labels").where(~is_held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores and offending offsets of each document."""
    docs = read(spark, folder, "documents")
    scored = toxicity.score_documents(docs, toxicity_model(docs, spark, folder))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, by kind and place."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] != "novel")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return secrets.scan_secrets(read(spark, folder, "documents")).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in secrets.KINDS),
        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"), secrets.spans_text(spans).alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens of each document and the text they decode to, as digests."""
    encoded = byte_bpe.encode_texts(read(spark, folder, "documents"))
    return byte_bpe.decode_ids(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_bpe.ids_text(F.col("ids")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups of similar ones."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    return substrings.remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's slot in a mix of all sources by tempered weights."""
    return mixing.mix_sources(read(spark, folder, "documents")).select("doc_id", "source", "mix.*")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document's bytes without strings that stand earlier."""
    return suffix_repeats.remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and the tenth that is drawn by it."""
    return target_sampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's byte-level tokens align with its sentence pieces."""
    return token_alignment.align_tokens(read(spark, folder, "documents"))

"""Ready-to-run jobs over the ``documents`` table of a folder.

Each takes (spark, source_dir) and returns a DataFrame with a row per document
(or per piece of one). Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names on the Spark driver.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import best_fit, bpe, exact_copies, fingerprints, language, ngram_join, packing, quality, repeated_passages, secret_scan, sharding

SHARDS = 8
LEAST_QUALITY = 0.3


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The folder's documents."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def tokenizer_definition(name: str) -> str:
    """The text of a tokenizers JSON file in the folder TOKENIZER_DIR."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def with_labels(docs: DataFrame, source_dir: str) -> DataFrame:
    """Those of ``docs`` that have a quality label outside fold 0 of 5, with the label."""
    labels = docs.sparkSession.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "quality")
    return docs.filter(_fold("doc_id", 5) != 0).select("doc_id", "text").join(labels, "doc_id")


def _fold(key: str, folds: int) -> Column:
    """Fold of an id, by the CRC-32 of its digits."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every text, learned from the documents outside fold 1 of 3."""
    docs = documents(spark, source_dir)
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    model = spark.sparkContext.broadcast(language.fit_languages(docs.filter(~held_out)))
    rows = docs.select("doc_id", held_out.alias("held_out"), language.predict_language("text", model).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in SHARDS shards of nearly equal bytes; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, source_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copies")
    )
    placed = sharding.assign_shards(rows, "size", "copies", "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of every document's set of five-word shingles and its group of near duplicates."""
    return ngram_join.near_duplicate_groups(documents(spark, source_dir))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every text: counts by pattern and all places."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.fit_ratios(docs)).drop("text")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{k}") for i, k in enumerate(secret_scan.KINDS[:3])],
        F.sha2(secret_scan.describe(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.describe(F.col("secrets")).alias("spans"),
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens that mix sources evenly."""
    pieces = packing.pack(documents(spark, source_dir), tokenizer_definition("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def whole_packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces of all documents in as few sequences of 1,024 tokens as possible; only longer documents are cut."""
    pieces = best_fit.pack_whole_texts(documents(spark, source_dir), tokenizer_definition("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of every text and the text decoded from them, as digests."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    coded = bpe.encode_and_decode(docs, tokenizer_definition("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited text, whose last half comes from the next document."""
    docs = documents(spark, source_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = fingerprints.with_next(fingerprints.with_fingerprint(docs, "text", "fingerprint"), "doc_id", ["text", "fingerprint"])
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", length.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    rows = fingerprints.with_fingerprint(rows, "edited", "edited_fingerprint")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which one stays."""
    return exact_copies.find_copies(documents(spark, source_dir))


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words left in every document once passages that the corpus repeats are removed."""
    rows = repeated_passages.remove_repeated_passages(documents(spark, source_dir).select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every text, learned from the labels outside fold 0 of 5."""
    docs = documents(spark, source_dir)
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    model = spark.sparkContext.broadcast(quality.fit_quality(with_labels(docs, source_dir)))
    rows = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score("text", model).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))

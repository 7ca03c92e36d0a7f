"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and works on all that the stage
before it kept. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import exact_copies, jobs, ngram_join, packing, quality, secret_scan
from shelfwise.llm.storage import saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose text the quality model rejects."""
    model = spark.sparkContext.broadcast(quality.fit_quality(jobs.with_labels(docs, source_dir)))
    return docs.filter(quality.quality_score("text", model) >= jobs.LEAST_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group linked by shared five-word shingles."""
    return ngram_join.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace passwords, keys and other random strings in the texts."""
    rows = docs.select("text", F.struct("*").alias("row"))
    masked = secret_scan.mask_secrets(secret_scan.find_secrets(rows, secret_scan.fit_ratios(docs)))
    changed = F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return masked.select(changed.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize all texts and cut them into sequences that mix sources evenly."""
    return packing.pack(docs, jobs.tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written before the next reads it."""
    docs = jobs.documents(spark, source_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs

"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory, which contains
the `labels` and `benchmark` tables. All stages except the last preserve their input columns. Every
stage accepts an empty DataFrame, and the first stage drops documents with null or empty text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm import bpe
from tripmill.llm.decontamination import drop_contaminated
from tripmill.llm.line_dedup import drop_repeated_lines
from tripmill.llm.quality_rules import drop_low_quality
from tripmill.llm.queries import train_line_labeller
from tripmill.llm.simhash import drop_near_duplicates
from tripmill.tables import read_table
from tripmill.toolkit.scratch import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    return drop_low_quality(docs, train_line_labeller(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans (keeping the first), drop documents left empty, and update `n_chars`."""
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster (four-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its `doc_id`, `n_tokens`, token `ids` and decoded `text`."""
    vocabulary = bpe.load_vocabulary()
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        bpe.decode(F.col("ids"), vocabulary).cast("string").alias("text"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with Workspace("corpus") as workspace:
        for _, stage in STAGES:
            docs = workspace.materialize(stage(spark, docs, sf_dir), replacing=docs)
        return workspace.retain(docs)

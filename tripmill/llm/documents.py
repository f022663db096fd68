"""Shared helpers for repartitioning, sampling and joining document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.toolkit.files import FileSystem
from tripmill.toolkit.joins import broadcast_if_measured_small, broadcast_if_small

KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"
_SMALL_FILE_BYTES = 32 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return the join key that identifies a document across passes. Rows share it only if id and text both match."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition `docs` across all cores if it is read from so few small files that most cores would be idle.

    Also sets a small Arrow batch size, unless the session already has one, to save JVM and Python memory.
    """
    spark = docs.sparkSession
    files = docs.inputFiles()
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    parallelism = spark.sparkContext.defaultParallelism
    if 0 < 2 * len(files) <= parallelism and all(
        FileSystem(spark, file).size(file) <= _SMALL_FILE_BYTES for file in files
    ):
        return docs.repartition(parallelism)
    return docs


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string and repartitioning small inputs."""
    return repartition_small_input(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, appending underscores as needed to avoid a collision with the columns of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_document_key(
    docs: DataFrame,
    annotations: DataFrame,
    name: str,
    row_bytes: Column,
    how: str = "left",
) -> DataFrame:
    """Join `annotations` to `docs` as the struct column `name`.

    `annotations` must be a materialised table with one row per `document_key`, stored in `doc`. If its
    size as measured by `row_bytes` is small enough, it is broadcast to avoid shuffling the texts.
    """
    annotation_structs = broadcast_if_measured_small(annotations, row_bytes).select(
        F.struct("*").alias(name)
    )
    return docs.join(annotation_structs, document_key() == F.col(name)["doc"], how)


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of `num_folds`. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: Column, max_rows: int
) -> DataFrame:
    """Return (`doc_id`, `text`, `label`) for a deterministic sample of at most `max_rows` labelled ids.

    Null labels and ids are skipped. Duplicate ids are resolved by taking the maximum label and text.
    """
    valid_labels = labels.select(
        "doc_id", label_col.cast("int").alias("label")
    ).dropna()
    matched_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sampled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast_if_small(sampled_labels, max_rows), "doc_id"
    )
    docs_by_id = sampled_docs.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
    ).groupBy("doc_id")
    return docs_by_id.agg(F.max("text").alias("text"), F.max("label").alias("label"))

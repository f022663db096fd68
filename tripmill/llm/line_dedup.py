"""Line deduplication: keep only the first occurrence of each three-line window in the corpus.

Implemented entirely in Spark SQL. Only 128-bit window hashes are shuffled, and map-side aggregation
reduces even a window shared by a third of all documents to one row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.documents import (
    join_by_document_key,
    document_key,
    unique_column_name,
    select_id_and_text,
    repartition_small_input,
    text_or_empty,
)
from tripmill.toolkit.joins import broadcast_if_small
from tripmill.toolkit.scratch import Workspace, materialize

WINDOW_LINES = 3


def dedup_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Remove duplicate windows of consecutive lines, keeping the first occurrence of each.

    Texts are split on line feeds, and lines are compared exactly. Occurrences are ordered by `doc_id`
    (nulls first), text hash and position, so duplicates within a document are removed too. All-blank
    windows are ignored, and texts shorter than `window_lines` have no windows. Rows with the same id
    and text are treated as one document and get the same result.

    Returns one row per input row with `doc_id`, the remaining `text` (nulls are preserved), `n_lines`,
    `n_removed` and the merged `removed` line ranges as zero-based, half-open (`start`, `end`) pairs.
    """
    annotated_df, removed_col = _with_removed_runs(
        docs.select("doc_id", "text"), window_lines
    )
    removed = F.coalesce(
        F.col(removed_col)["runs"],
        F.array().cast("array<struct<start: int, end: int>>"),
    )
    line_count = F.when(text_or_empty() == "", 0).otherwise(
        F.size(F.split(text_or_empty(), "\n"))
    )
    return annotated_df.select(
        "doc_id",
        _remaining_text(F.col(removed_col)["runs"]).alias("text"),
        line_count.cast("long").alias("n_lines"),
        F.aggregate(
            removed,
            F.lit(0).cast("long"),
            lambda acc, run: acc + run["end"] - run["start"],
        ).alias("n_removed"),
        removed.alias("removed"),
    )


def drop_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, preserving all columns and dropping rows emptied by deduplication."""
    annotated_df, removed_col = _with_removed_runs(docs, window_lines)
    deduped_df = annotated_df.withColumn(
        "text", _remaining_text(F.col(removed_col)["runs"])
    )
    return deduped_df.filter(F.col(removed_col).isNull() | (F.col("text") != "")).drop(
        removed_col
    )


def _with_removed_runs(docs: DataFrame, window_lines: int) -> tuple[DataFrame, str]:
    """Add a nullable struct column with the `runs` to remove, and return the DataFrame and the column name."""
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    with Workspace("lines") as workspace:
        windows_df = workspace.materialize(
            _hash_windows(select_id_and_text(docs), window_lines)
        )
        join_keys = ["high", "low"]
        position = F.struct("doc", "start")
        duplicate_keys_df = workspace.materialize(
            windows_df.groupBy(*join_keys)
            .count()
            .filter(F.col("count") > 1)
            .drop("count")
        )
        duplicate_key_count = duplicate_keys_df.count()
        occurrences_df = workspace.materialize(
            windows_df.join(
                broadcast_if_small(duplicate_keys_df, duplicate_key_count),
                join_keys,
                "semi",
            )
        )
        first_seen_df = workspace.materialize(
            occurrences_df.groupBy(*join_keys).agg(F.min(position).alias("first"))
        )
        duplicates_df = occurrences_df.join(
            broadcast_if_small(first_seen_df, duplicate_key_count, 128), join_keys
        ).filter(position != F.col("first"))
        starts_df = duplicates_df.groupBy("doc").agg(
            F.sort_array(F.collect_set("start")).alias("starts")
        )
        runs_df = materialize(
            starts_df.select(
                "doc", _merge_windows(F.col("starts"), window_lines).alias("runs")
            ),
            "lines",
        )
    removed_col = unique_column_name(docs, "removed_lines")
    return (
        join_by_document_key(
            repartition_small_input(docs), runs_df, removed_col, 32 * F.size("runs")
        ),
        removed_col,
    )


def _hash_windows(texts_df: DataFrame, size: int) -> DataFrame:
    """Return (`doc`, `start`, `high`, `low`) per non-blank window, where `high` and `low` are the halves of its hash."""

    def hash_line(line: Column) -> Column:
        hash_halves = F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias(
            "low"
        )
        return F.struct(*hash_halves, line.rlike(r"\S").alias("filled"))

    def hash_window(_: Column, start: Column) -> Column:
        lines = [F.get("lines", start + offset) for offset in range(size)]
        hash_halves = (
            F.xxhash64(*(line[half] for line in lines)).alias(half)
            for half in ("high", "low")
        )
        is_valid = lines[-1].isNotNull() & F.array_contains(
            F.array(*(line["filled"] for line in lines)), True
        )
        return F.when(is_valid, F.struct(start.alias("start"), *hash_halves))

    # The explode prevents Spark from re-splitting and re-hashing the text for every window.
    lines = F.explode(F.array(F.transform(F.split("text", "\n"), hash_line)))
    lines_df = texts_df.select(document_key().alias("doc"), "text").select(
        "doc", lines.alias("lines")
    )
    return lines_df.select(
        "doc", F.inline(F.array_compact(F.transform("lines", hash_window)))
    )


def _merge_windows(starts: Column, size: int) -> Column:
    """Merge overlapping or adjacent windows into line ranges. `starts` must be in ascending order."""
    first_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(start > F.get(starts, i - 1) + size, F.lit(True)),
    )
    last_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(start + size < F.get(starts, i + 1), F.lit(True)),
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(first.alias("start"), (last + size).alias("end")),
    )


def _remaining_text(runs: Column) -> Column:
    """Return the text without the lines in `runs`, or the full text if there are none to remove."""

    def join_remaining_lines(lines: Column) -> Column:
        gap_starts = F.array_prepend(runs["end"], 0)
        gap_ends = F.array_append(runs["start"], F.size(lines))
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.when(start < end, F.sequence(start, end - 1)),
        )
        return F.array_join(
            F.transform(F.flatten(F.array_compact(gaps)), lambda i: lines[i]), "\n"
        )

    remaining = F.transform(
        F.array(F.split(text_or_empty(), "\n")), join_remaining_lines
    )[0]
    return F.when(runs.isNull(), F.col("text").cast("string")).otherwise(remaining)

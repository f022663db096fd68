"""SimHash near-duplicate detection, using Golay-code blocking keys to generate candidates.

Fingerprints are deduplicated first, so exact duplicates are searched only once. Distinct fingerprints are
grouped by blocking key (`golay`) and compared by Hamming distance. Each task emits only a spanning forest
of its matches, which avoids materializing every pair in a group of near-duplicates.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays, golay
from tripmill.llm.chunks import Chunk, apply_chunk_udf
from tripmill.llm.documents import (
    join_by_document_key,
    document_key,
    unique_column_name,
    select_id_and_text,
    get_shuffle_partitions,
)
from tripmill.toolkit.graph import connected_components
from tripmill.toolkit.joins import broadcast_if_small
from tripmill.toolkit.scratch import Workspace, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = golay.MAX_DISTANCE
HASH_SEED = 42
# Target fingerprints per salt bucket. Skewed keys are compared in tiles (bucket pairs) spread across tasks.
TILE_ROWS = 2_048

# Number of fingerprints sampled per `tile_rows` to detect skewed keys.
_SAMPLES_PER_TILE = 32
_FINGERPRINT_BATCH_SIZE = 1_024


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the signed 64-bit SimHash of a text: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time.
    A text with fewer than `shingle_words` words is a single shingle; one without words has fingerprint 0.
    """

    def hash_shingles(text: bytes) -> np.ndarray:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        return np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            "<u8",
        )

    def compute_fingerprints(chunk: Chunk) -> pa.Array:
        majority_bits = np.empty((len(chunk), 64), bool)
        for row_bits, hashes in zip(
            majority_bits, map(hash_shingles, chunk.texts.to_pylist())
        ):
            row_bits[:] = (
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
                > len(hashes) // 2
            )
        return pa.array(np.packbits(majority_bits).view("<i8"))

    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_chunk_udf(compute_fingerprints, "bigint", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (`doc_id`, `fingerprint`, `component_id`) for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest id
    in the document's connected component. Texts without words are matched like any others. `component_id`
    is null only if every id in the component is null.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    group_stats = members.groupBy("group").agg(
        F.min("doc.doc_id").alias("smallest"), F.count("*").alias("size")
    )
    duplicate_groups = materialize(group_stats.filter(F.col("size") > 1), "simhash")
    return members.join(
        broadcast_if_small(duplicate_groups, duplicate_groups.count()), "group", "left"
    ).select(
        "doc.doc_id",
        "fingerprint",
        F.coalesce("smallest", "doc.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, preserving all columns.

    Null ids sort last. Ties on id are broken by the smallest text hash.
    """
    doc_counts = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("group", "doc")
        .count()
    )
    first = F.min(F.struct(F.isnull("doc.doc_id"), "doc", "count")).alias("first")
    survivors = materialize(
        doc_counts.groupBy("group").agg(first).select("first.doc", "first.count"),
        "simhash",
    )
    key_col = unique_column_name(docs, "survivor")
    deduped = join_by_document_key(
        docs, survivors.filter(F.col("count") == 1), key_col, F.lit(0), "inner"
    )
    tied = survivors.filter(F.col("count") > 1)
    if not tied.isEmpty():
        deduped = deduped.union(
            join_by_document_key(docs, tied, key_col, F.lit(0), "inner").dropDuplicates(
                [key_col]
            )
        )
    return deduped.drop(key_col)


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (`fingerprint`, `component`) for each distinct fingerprint within `max_distance` bits of another."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {golay.MAX_DISTANCE}")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(batches, "key", "tile"):
            yield _find_spanning_edges(batch, max_distance)

    with Workspace("simhash") as workspace:
        distinct = workspace.materialize(fingerprints.select("fingerprint").distinct())
        # Key generation expands the data 300x, so repartition explicitly rather than sizing tasks by input bytes.
        keys = _generate_blocking_keys(
            distinct.repartition(get_shuffle_partitions(distinct), "fingerprint")
        )
        tiled = _assign_tiles(
            keys, workspace.materialize(_find_skewed_keys(distinct, tile_rows))
        )
        candidates = tiled.repartition("key", "tile").sortWithinPartitions(
            "key", "tile"
        )
        components = connected_components(
            candidates.mapInArrow(verify_candidates, "source bigint, target bigint")
        )
    return components.withColumnRenamed("node", "fingerprint")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return (`doc`, `fingerprint`, `group`) for each row, where `group` is its component's smallest fingerprint."""
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        select_id_and_text(docs).select(document_key().alias("doc"), fingerprint),
        "simhash",
    )
    components = fingerprint_components(fingerprints, max_distance)
    joined = fingerprints.join(
        broadcast_if_small(components, components.count()), "fingerprint", "left"
    )
    return joined.select(
        "doc", "fingerprint", F.coalesce("component", "fingerprint").alias("group")
    )


def _generate_blocking_keys(fingerprints: DataFrame) -> DataFrame:
    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _FINGERPRINT_BATCH_SIZE):
                batch_fingerprints = batch["fingerprint"][
                    start : start + _FINGERPRINT_BATCH_SIZE
                ].to_numpy()
                keys, source_indices = golay.fuzzy_keys(batch_fingerprints)
                yield pa.record_batch(
                    {"key": keys, "fingerprint": batch_fingerprints[source_indices]}
                )

    return fingerprints.mapInArrow(explode_keys, "key bigint, fingerprint bigint")


def _find_skewed_keys(fingerprints: DataFrame, tile_rows: int) -> DataFrame:
    """Return each skewed `key` and its salt bucket count, `sides`. Sampling affects load balance, not results."""
    step = max(tile_rows // _SAMPLES_PER_TILE, 1)
    key_counts = (
        _generate_blocking_keys(
            fingerprints.filter(F.pmod(F.xxhash64("fingerprint"), step) == 0)
        )
        .groupBy("key")
        .count()
    )
    num_buckets = F.ceil(F.col("count") * step / tile_rows)
    return key_counts.filter(num_buckets > 2).select("key", num_buckets.alias("sides"))


def _assign_tiles(keys: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Add `tile` by salting each skewed key's fingerprints into buckets, with one tile per pair of buckets."""
    bucket = F.pmod(F.hash("fingerprint"), F.col("sides"))
    other_buckets = F.array_remove(F.sequence(F.lit(0), F.col("sides") - 1), bucket)
    tile = F.least(bucket, "other") * F.col("sides") + F.greatest(bucket, "other")
    return (
        keys.join(broadcast_if_small(skewed_keys, skewed_keys.count()), "key", "left")
        .withColumn("other", F.explode_outer(other_buckets))
        .select("key", F.zeroifnull(tile).alias("tile"), "fingerprint")
    )


def _find_spanning_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare fingerprints within each tile and return an edge from each to the smallest in its component."""
    key, tile, fingerprint = arrays.columns_to_numpy(
        batch, "key", "tile", "fingerprint"
    )
    run_starts, sizes = arrays.find_runs(key, tile)
    run_starts = run_starts[sizes > 1]
    sizes = sizes[sizes > 1]
    nodes, node_ids = np.unique(
        fingerprint[arrays.concat_ranges(run_starts, sizes)], return_inverse=True
    )
    bits = nodes.view(np.uint64)[node_ids]
    offsets = arrays.sizes_to_offsets(sizes)
    tile_ids = arrays.segment_ids(sizes)
    roots = np.arange(len(nodes))

    rows, gap = np.arange(len(node_ids)), 1
    while len(rows := rows[rows + gap < offsets[tile_ids[rows] + 1]]):
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + gap]) <= max_distance]
        roots = _union_pairs(roots, node_ids[matches], node_ids[matches + gap])
        if gap.bit_count() == 1:
            # Skip tiles whose fingerprints already form a single component.
            row_roots = roots[node_ids]
            unmerged = np.minimum.reduceat(
                row_roots, offsets[:-1]
            ) != np.maximum.reduceat(row_roots, offsets[:-1])
            rows = rows[unmerged[tile_ids[rows]]]
        gap += 1
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (`left`, `right`) node pair and return the union-find forest with paths fully compressed."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots

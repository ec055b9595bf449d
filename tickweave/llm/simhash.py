"""Near-duplicate detection by exact, tiled comparison of 64-bit SimHash fingerprints.

Fingerprints within Hamming distance ``radius`` have popcounts that differ by at most ``radius``. Distinct fingerprints
are therefore partitioned into tiles by popcount, and only tiles with close popcounts are compared. Within a task, the
same bound on the popcounts of the four 16-bit blocks prunes most remaining candidates, and XOR verifies the rest.
No matching pair is missed. The comparison is quadratic in the number of distinct fingerprints; duplicates add no cost.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickweave.llm.components import connected_components, union_components
from tickweave.llm.frames import (
    make_row_udf,
    map_batches,
    row_key,
    split_by_bloom_filter,
    unique_column_name,
)
from tickweave.operators.joins import skew_join
from tickweave.sources.files import stash

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4

# 2 MB of fingerprints. Comparing two full tiles takes a few seconds.
TILE_SIZE = 2**18

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_COMPARISON_BATCH_SIZE = 2**17


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of the full text as a signed integer: the bitwise strict majority of its shingles' XXH64.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each time. A text with
    fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split() if text else []
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows are preserved and share a
    component. Rows with a null id are matched too, but ignored when choosing ``component_id``. Other columns are not
    read.
    """
    fingerprint_udf = make_row_udf(
        lambda text: fingerprint(text, shingle_words), "long"
    )
    hashed = stash(
        docs.select(
            F.col(id_column).alias("id"),
            fingerprint_udf(text_column).alias("fingerprint"),
        )
    )
    distinct = stash(hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = connected_components(find_spanning_edges(distinct, radius, tile_size)).toDF(
        "fingerprint", "root"
    )
    nodes = stash(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    component_ids = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = skew_join(nodes, component_ids, "root", "fingerprint").select(
        "fingerprint", "component_id"
    )
    grouped = skew_join(hashed, components, "fingerprint", "id")
    return grouped.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, with its columns unchanged.

    Identical rows are deduplicated too. All texts with no words form one group. Rows that a Bloom filter rules out as
    duplicates are kept without shuffling their text.
    """
    key = row_key(id_column, text_column)
    keyed = docs.select(key.alias("key"), F.col(text_column).alias("text"))
    groups = find_near_duplicate_groups(keyed, "key", "text", shingle_words, radius)
    key_counts = groups.groupBy(
        "key", (F.col("key") != F.col("component_id")).alias("goes")
    ).count()
    duplicate_keys = stash(key_counts.filter(F.col("goes") | (F.col("count") > 1)))
    retained, candidates = split_by_bloom_filter(docs, key, duplicate_keys)

    key_column = unique_column_name(docs, "_key")
    rank_column = unique_column_name(docs, "_copy")
    row_number = F.row_number().over(Window.partitionBy(key_column).orderBy(key_column))
    deduped = (
        candidates.withColumn(key_column, key)
        .withColumn(rank_column, row_number)
        .filter(F.col(rank_column) == 1)
    )
    keys_to_drop = duplicate_keys.filter("goes").select(F.col("key").alias(key_column))
    return retained.union(
        deduped.join(keys_to_drop, key_column, "anti").drop(key_column, rank_column)
    )


def find_spanning_edges(
    distinct_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return a sparse edge set over ``fingerprint`` with the same connectivity as all pairs within ``radius`` bits."""
    popcounts = distinct_fingerprints.select(
        "fingerprint", F.bit_count("fingerprint").alias("ones")
    )
    # Safe to collect: there are only 65 possible popcounts.
    tile_counts = {
        popcount: -(-count // tile_size)
        for popcount, count in popcounts.groupBy("ones").count().collect()
    }
    tile_offsets = np.cumsum(
        [0] + [tile_counts.get(popcount, 0) for popcount in range(65)]
    ).tolist()
    first_tile = F.lit(tile_offsets)
    popcount = F.col("ones")
    tile_id = first_tile[popcount] + F.pmod(
        F.hash("fingerprint"), first_tile[popcount + 1] - first_tile[popcount]
    )
    tiles = popcounts.groupBy("ones", tile_id.alias("tile")).agg(
        F.collect_list("fingerprint").alias("fingerprints")
    )

    # Tile ids increase with popcount, so the tiles within the radius form a contiguous id range.
    neighbour_ids = F.sequence(
        first_tile[F.greatest(popcount - radius, F.lit(0))],
        first_tile[F.least(popcount + radius + 1, F.lit(65))] - 1,
    )
    tile_pairs = (
        tiles.select("tile", F.explode(neighbour_ids).alias("other"), "fingerprints")
        .select(F.sort_array(F.array("tile", "other")).alias("couple"), "fingerprints")
        # Tile pairs are small but CPU-intensive, so AQE must not coalesce these partitions by size.
        .repartition(
            int(
                distinct_fingerprints.sparkSession.conf.get(
                    "spark.sql.shuffle.partitions"
                )
            ),
            "couple",
        )
        .groupBy("couple")
        .agg(F.collect_list("fingerprints").alias("tiles"))
    )

    def compare_tile_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch["tiles"]:
                yield pa.record_batch(
                    find_tile_edges([tile.values.to_numpy() for tile in pair], radius),
                    ["a", "b"],
                )

    return map_batches(tile_pairs.select("tiles"), compare_tile_pairs, "a long, b long")


def find_tile_edges(tiles: list[np.ndarray], radius: int) -> list[np.ndarray]:
    """Compare fingerprints within one tile or across two, and return the edge endpoints of a spanning forest."""
    grouped_tiles = [_group_by_popcount(tile) for tile in tiles]
    (left, left_popcounts, left_sizes), (right, right_popcounts, right_sizes) = (
        grouped_tiles[0],
        grouped_tiles[-1],
    )
    nodes = np.concatenate([sorted_tile for sorted_tile, _, _ in grouped_tiles])
    roots = np.arange(len(nodes))
    for popcounts, size, stop in zip(
        left_popcounts, left_sizes, left_sizes.cumsum(), strict=True
    ):
        right_indices = np.flatnonzero(
            np.repeat(
                np.abs(right_popcounts - popcounts).sum(axis=1) <= radius, right_sizes
            )
        )
        if len(tiles) == 1:
            right_indices = right_indices[right_indices >= stop - size]
        candidates = right[right_indices]
        step = _COMPARISON_BATCH_SIZE // (len(right_indices) + 1) + 1
        for start in range(stop - size, stop, step):
            within_radius = (
                np.bitwise_count(
                    left[start : min(start + step, stop), None] ^ candidates
                )
                <= radius
            )
            if within_radius.any():
                rows, columns = np.divmod(
                    np.flatnonzero(within_radius), len(candidates)
                )
                roots = union_components(
                    roots,
                    start + rows,
                    len(nodes) - len(right) + right_indices[columns],
                )
    has_parent = roots != np.arange(len(nodes))
    return [nodes[has_parent].view(np.int64), nodes[roots[has_parent]].view(np.int64)]


def _group_by_popcount(tile: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile sorted by the popcounts of its 16-bit blocks, plus each group's four popcounts and size."""
    packed_popcounts = np.bitwise_count(
        np.ascontiguousarray(tile).view(np.uint16)
    ).view(np.uint32)
    group_keys, group_sizes = np.unique(packed_popcounts, return_counts=True)
    return (
        tile[np.argsort(packed_popcounts)].view(np.uint64),
        group_keys.view(np.int8).reshape(-1, 4),
        group_sizes,
    )

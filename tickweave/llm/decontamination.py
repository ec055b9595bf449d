"""Detect benchmark contamination in training text, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The masks are chosen so
that at least one avoids all substituted words, wherever they occur. Corpus and benchmark are joined on their seeds, and
each hit is verified by comparing the surrounding words. A size-bounded Bloom filter drops non-matching corpus seeds
before the shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tickweave.llm.frames import (
    join_by_key,
    map_batches,
    row_key,
    split_by_bloom_filter,
)
from tickweave.llm.words import tokenise_words
from tickweave.operators.joins import skew_join
from tickweave.sources.files import stash

# Caps the Bloom filter at 128 MB. A saturated filter passes more false positives to the join, but never drops a match.
MAX_FILTER_CELLS = 2**24

_SEEDS = "seed long, bits long, start long, words long, context array<long>"
_SEEDS_AT_ONCE = 2**15
# Padding sentinel for positions outside the text. It cannot collide with a word hash, as those are always odd.
_NO_WORD = 0


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed settings. An overlap is ``window`` consecutive words with at most ``substitutions`` mismatches.

    Masks that could miss such an overlap raise ``ValueError``. An item shorter than the window is compared in full
    using separate masks, with the allowed number of mismatches scaled to its length and rounded down.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "11111101", "11001001111")

    def __post_init__(self):
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(range(self.window), self.substitutions):
            if all(mask & sum(1 << pos for pos in positions) for mask in shifted_masks):
                raise ValueError(
                    f"The masks miss an overlap that differs at the words {positions}"
                )

    @property
    def reach(self) -> int:
        """The maximum offset, in words, of a seed from the start of an overlap containing it."""
        return self.window - min(map(len, self.masks))

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return masks that detect every overlap of ``length`` words, for lengths from 1 to ``window``."""
        if length == self.window:
            return self.masks
        # Pigeonhole principle: with two more groups than allowed substitutions, at least two groups match exactly.
        num_groups = length * self.substitutions // self.window + 2
        pairs = combinations(range(num_groups), 2)
        return tuple(
            "".join("1" if pos % num_groups in pair else "0" for pos in range(length))
            for pair in pairs
        )

    def kernels(self, length: int) -> list[np.ndarray]:
        """Return a hash kernel per mask for ``length`` words: odd multipliers at its 1 positions, zeros elsewhere."""
        masks = self.masks_for(length)
        rng = np.random.default_rng(self.window - length)
        multipliers = (
            rng.integers(2**64, size=(len(masks), self.window), dtype=np.uint64) | 1
        )
        return [
            multipliers[i, : len(mask)] * np.array([*mask], np.uint64)
            for i, mask in enumerate(masks)
        ]


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seeds: SpacedSeeds | None = None,
) -> DataFrame:
    """Add a ``contaminated`` flag: whether any part of a text overlaps a ``benchmark`` item (``item_id``, ``text``).

    ``first_word`` (inclusive) and ``end_word`` (exclusive) are zero-based word offsets spanning all overlaps.
    ``substitutions`` is the lowest mismatch count of any overlap, and ``item_id`` is the smallest id among the items
    with that count. All four are null for a clean text.

    Case and punctuation are ignored. An item shorter than the window must appear in full: by default with at most one
    substitution if it has 7 to 12 words, and exactly if it has fewer. Even a single-word item flags every text that
    contains it. Documents and items with no words never match, and an empty benchmark flags nothing. All rows are
    preserved, including duplicates. The five added columns replace any input columns of the same name.
    """
    overlaps = _find_overlaps(
        docs, benchmark, id_column, text_column, seeds or SpacedSeeds()
    )
    joined = join_by_key(docs, row_key(id_column, text_column), overlaps, "left")
    return joined.withColumn("contaminated", F.col("first_word").isNotNull())


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seeds: SpacedSeeds | None = None,
) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` would flag, leaving the columns unchanged.

    Only the few rows that pass a Bloom filter are shuffled.
    """
    overlaps = _find_overlaps(
        docs, benchmark, id_column, text_column, seeds or SpacedSeeds()
    )
    key = row_key(id_column, text_column)
    clean, candidates = split_by_bloom_filter(docs, key, overlaps)
    return clean.union(join_by_key(candidates, key, overlaps.select("key"), "anti"))


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str,
    text_column: str,
    seeds: SpacedSeeds,
) -> DataFrame:
    """Return one row of overlap details per contaminated document ``key``."""
    item_seeds = _explode_seeds(
        benchmark.select(F.col("item_id").alias("key"), "text"), seeds
    )
    # Deduplicate passages shared by many items, such as instructions, before the join.
    passages = stash(
        item_seeds.groupBy(
            "seed",
            "bits",
            F.col("context").alias("passage"),
            F.least("words", F.lit(seeds.window)),
        )
        .agg(F.min("key"))
        .toDF("seed", "bits", "passage", "length", "item_id")
    )
    keyed_docs = docs.select(
        row_key(id_column, text_column).alias("key"), F.col(text_column).alias("text")
    )
    lengths = [length for (length,) in passages.select("length").distinct().collect()]
    hits = stash(
        _explode_seeds(
            keyed_docs, seeds, lengths, _build_seed_bloom_filter(passages)
        ).drop("bits", "words")
    )

    def mismatch_cost(left, right):
        return F.when((left == _NO_WORD) | (right == _NO_WORD), seeds.window).otherwise(
            (left != right).cast("int")
        )

    window_costs = F.slice("costs", F.col("shift") + 1, F.col("length").cast("int"))
    first_word = F.col("start") - seeds.reach + F.col("shift")
    return stash(
        skew_join(hits, passages, "seed", "key")
        .withColumn("costs", F.zip_with("context", "passage", mismatch_cost))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(seeds.reach))))
        .withColumn(
            "substitutions", F.aggregate(window_costs, F.lit(0), lambda acc, x: acc + x)
        )
        .filter(
            F.col("substitutions") * seeds.window
            <= F.col("length") * seeds.substitutions
        )
        .groupBy("key")
        .agg(
            F.min(F.struct("substitutions", "item_id"))["item_id"].alias("item_id"),
            F.min("substitutions").alias("substitutions"),
            F.min(first_word).alias("first_word"),
            F.max(first_word + F.col("length")).alias("end_word"),
        )
    )


def _build_seed_bloom_filter(passages: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter of the benchmark seeds, with each seed's bits in one 64-bit cell."""
    num_cells = min(2 ** (2 * passages.count()).bit_length(), MAX_FILTER_CELLS)
    cell_bits = (
        passages.groupBy(F.col("seed").bitwiseAND(num_cells - 1))
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[cell_bits[0].to_numpy()] = cell_bits[1].to_numpy()
    return passages.sparkSession.sparkContext.broadcast(cells)


def _explode_seeds(
    texts: DataFrame,
    seeds: SpacedSeeds,
    lengths: list[int] | None = None,
    seed_filter: Broadcast | None = None,
) -> DataFrame:
    """Explode each ``text`` into one row per seed that passes the filter, with the hashes of the surrounding words.

    Seeds are generated for overlaps of the given ``lengths``, defaulting to the text's word count capped at the window.
    """
    kernels = {length: seeds.kernels(length) for length in range(1, seeds.window + 1)}
    context_size = seeds.reach + seeds.window
    schema = StructType([texts.schema["key"], *StructType.fromDDL(_SEEDS)])

    def generate_seeds(text: str | None) -> Iterator[tuple[np.ndarray, ...]]:
        words = (
            np.fromiter(
                map(xxh3_64_intdigest, map(str.encode, tokenise_words(text))), np.uint64
            )
            | 1
        )
        target_lengths = [min(len(words), seeds.window)] if lengths is None else lengths
        for kernel in (
            kernel
            for length in target_lengths
            if 0 < length <= len(words)
            for kernel in kernels[length]
        ):
            # Drop the lowest bit: in a sum of odd numbers it depends only on the number of terms.
            hashes = (np.correlate(words, kernel) >> 1).view(np.int64)
            bits = (
                1 << (hashes >> 57)
                | 1 << (hashes >> 51 & 63)
                | 1 << (hashes >> 45 & 63)
                | 1 << (hashes >> 39 & 63)
            )
            starts = np.arange(len(hashes))
            if seed_filter:
                starts = starts[
                    seed_filter.value[hashes & len(seed_filter.value) - 1] & bits
                    == bits
                ]
            if starts.size:
                contexts = sliding_window_view(
                    np.pad(words.view(np.int64), (seeds.reach, seeds.window)),
                    context_size,
                )
                for chunk in np.array_split(starts, len(starts) // _SEEDS_AT_ONCE + 1):
                    yield hashes[chunk], bits[chunk], chunk, np.full(
                        len(chunk), len(words)
                    ), contexts[chunk].ravel()

    def build_record_batch(
        keys: pa.Array, buffer: list[tuple[np.ndarray, ...]]
    ) -> pa.RecordBatch:
        row_indices, *scalar_columns, contexts = map(
            np.concatenate, zip(*buffer, strict=True)
        )
        context = pa.ListArray.from_arrays(
            np.arange(0, len(contexts) + 1, context_size), contexts
        )
        return pa.record_batch(
            [keys.take(row_indices), *scalar_columns, context], schema.names
        )

    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, num_buffered = [], 0
            for row_index, text in enumerate(batch["text"]):
                for columns in generate_seeds(text.as_py()):
                    buffer.append((np.full(len(columns[0]), row_index), *columns))
                    num_buffered += len(columns[0])
                    if num_buffered >= _SEEDS_AT_ONCE:
                        yield build_record_batch(batch["key"], buffer)
                        buffer, num_buffered = [], 0
            if buffer:
                yield build_record_batch(batch["key"], buffer)

    return map_batches(texts, explode_batches, schema)

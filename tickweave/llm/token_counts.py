"""Per-section and per-field token counts that sum to the document total.

Encoding sections separately yields different tokens from those a model sees. Instead, each document is encoded once,
token and section character spans are interval-joined, and a rule assigns tokens that overlap several sections to one.
Both sides of the join come from the same row, so it runs as a sorted merge within the task and no tokens are shuffled.
"""

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickweave.llm.frames import map_batches

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE uses to split text into words before merging.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

PARAGRAPH_END = r"\n\s*"
SENTENCE_END = r"[.!?]\s+|\n\s*"

# Attribution rules: assign a token to the section containing its first character, its last, or the largest overlap.
RULES = ("first", "last", "most")

_COUNTS = "section int, start long, end long, tokens long, crossing_tokens long, doc_tokens long"

# tiktoken's regex engine fails on a run of about a million spaces, so longer texts are pre-tokenized outside it.
_MATCHER_CHARS = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """The merge ranks and pre-tokenization pattern of a byte-level BPE tokenizer."""

    ranks: dict[bytes, int]
    pattern: str = WORD_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = WORD_PATTERN) -> "Vocabulary":
        """Load merge ranks from ``path``, which defaults to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            },
            pattern,
        )


class OffsetEncoder:
    """A BPE encoder that returns the character offsets of each token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._texts = tiktoken.Encoding(
            "texts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._words = tiktoken.Encoding(
            "words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._pattern = regex.compile(pattern)
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end character offsets. Tokens that split a character all span it."""
        if len(text) <= _MATCHER_CHARS:
            tokens = self._texts.encode_to_numpy(text, disallowed_special=())
        else:
            words = (match[0] for match in self._pattern.finditer(text))
            tokens = np.fromiter(
                (
                    token
                    for word in words
                    for token in self._words.encode_ordinary(word)
                ),
                np.uint32,
            )
        byte_lengths = self._sizes[tokens]
        byte_ends = byte_lengths.cumsum()
        cumulative_chars = (np.frombuffer(text.encode(), np.uint8) >> 6 != 2).cumsum(
            dtype=np.int32
        )
        return (
            cumulative_chars[byte_ends - byte_lengths] - 1,
            cumulative_chars[byte_ends - 1],
        )


def count_tokens_per_span(
    docs: DataFrame,
    spans: Column,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text: Column | str = "text",
    rule: str = "most",
) -> DataFrame:
    """Count tokens in ``spans``, an array of structs with zero-based ``start`` and ``end`` character offsets.

    Returns one row per span with the id, the array index as ``section``, ``start``, ``end``, the span's ``tokens``, how
    many of them cross its boundaries (``crossing_tokens``) and the document total (``doc_tokens``). Spans may overlap
    and be unsorted; ties under ``rule`` go to the lower array index. Tokens outside all spans are counted in a row with
    a null ``section``, which is also the only row for a document without spans, so ``tokens`` always sums to the total.

    Null text is treated as empty, and null, empty or reversed spans have no tokens. Special tokens are encoded as
    ordinary text. Duplicate rows are counted separately, ids may be null, and other columns are not read.
    """

    def parse_spans(_: str, doc_spans: list[dict | None] | None) -> np.ndarray:
        bounds = [
            (span["start"], span["end"]) if span else (None, None)
            for span in doc_spans or ()
        ]
        return np.array(
            [(0, 0) if None in pair else pair for pair in bounds], np.int64
        ).reshape(-1, 2)

    return _count(docs.select(id_column, text, spans), parse_spans, vocabulary, rule)


def count_tokens_per_section(
    docs: DataFrame,
    vocabulary: Vocabulary,
    section_end: str = PARAGRAPH_END,
    id_column: str = "doc_id",
    text_column: str = "text",
    rule: str = "most",
) -> DataFrame:
    """Count tokens as in :func:`count_tokens_per_span`, splitting the text after each match of ``section_end``."""
    end_pattern = re.compile(section_end)

    def find_sections(text: str) -> np.ndarray:
        boundaries = np.unique(
            [0, *(match.end() for match in end_pattern.finditer(text)), len(text)]
        )
        return np.column_stack([boundaries[:-1], boundaries[1:]])

    return _count(docs.select(id_column, text_column), find_sections, vocabulary, rule)


def count_tokens_per_field(
    rows: DataFrame,
    fields: Sequence[str],
    vocabulary: Vocabulary,
    separator: str = "\n",
    id_column: str = "doc_id",
    rule: str = "most",
) -> DataFrame:
    """Apply :func:`count_tokens_per_span` to the concatenated ``fields``, adding each section's name as ``field``.

    Null fields are treated as empty. Tokens entirely within separators are counted in the row with a null ``field``.
    """
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    spans, start = [], F.lit(0)
    for value in values:
        spans.append(
            F.struct(start.alias("start"), (start + F.length(value)).alias("end"))
        )
        start = start + F.length(value) + len(separator)
    counts = count_tokens_per_span(
        rows,
        F.array(*spans),
        vocabulary,
        id_column,
        F.concat_ws(separator, *values),
        rule,
    )
    return counts.withColumn("field", F.get(F.lit(list(fields)), "section"))


def attribute_tokens(
    starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Assign sorted token spans to sections and return each section's total and boundary-crossing token counts."""
    section_starts, section_ends = sections.T
    first_token = np.searchsorted(ends, section_starts, side="right")
    overlap_counts = np.where(
        section_ends > section_starts,
        np.searchsorted(starts, section_ends) - first_token,
        0,
    )
    section = np.repeat(np.arange(len(sections)), overlap_counts)
    token = (
        np.arange(len(section))
        + (first_token + overlap_counts - overlap_counts.cumsum())[section]
    )

    lower = np.maximum(starts[token], section_starts[section])
    upper = np.minimum(ends[token], section_ends[section])
    scores = {"first": -lower, "last": upper, "most": upper - lower}[rule]
    scores = scores * len(sections) - section
    max_scores = np.full(len(starts), np.iinfo(np.int64).min)
    np.maximum.at(max_scores, token, scores)
    best = scores == max_scores[token]
    crossing = best & (upper - lower < (ends - starts)[token])
    return np.bincount(section[best], minlength=len(sections)), np.bincount(
        section[crossing], minlength=len(sections)
    )


def _count(
    rows: DataFrame,
    get_sections: Callable[..., np.ndarray],
    vocabulary: Vocabulary,
    rule: str,
) -> DataFrame:
    """Count tokens per section. ``rows`` holds the id, the text, then any extra arguments for ``get_sections``."""
    if rule not in RULES:
        raise ValueError(f"The rule must be one of {RULES}")
    broadcast_vocabulary = rows.sparkSession.sparkContext.broadcast(vars(vocabulary))
    schema = StructType([rows.schema[0], *StructType.fromDDL(_COUNTS)])

    def count_doc(
        encoder: OffsetEncoder, text: str | None, *section_args: object
    ) -> np.ndarray:
        starts, ends = encoder.spans(text or "")
        sections = get_sections(text or "", *section_args)
        tokens, crossing = attribute_tokens(starts, ends, sections, rule)
        section_ids = np.arange(len(sections))
        counts = np.column_stack(
            [
                section_ids,
                sections,
                tokens,
                crossing,
                np.full(len(sections), len(starts)),
            ]
        )
        if (unassigned := len(starts) - tokens.sum()) or not len(sections):
            counts = np.vstack([counts, [-1, 0, 0, unassigned, 0, len(starts)]])
        return counts

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = OffsetEncoder(**broadcast_vocabulary.value)
        for batch in batches:
            ids, *inputs = batch.columns
            results = [
                count_doc(encoder, *(value.as_py() for value in row))
                for row in zip(*inputs, strict=True)
            ]
            section, start, end, *counts = np.concatenate(results).T
            span_columns = [
                pa.array(values, mask=section < 0)
                for values in (section.astype(np.int32), start, end)
            ]
            repeated_ids = ids.take(
                np.repeat(np.arange(len(results)), [len(result) for result in results])
            )
            yield pa.record_batch([repeated_ids, *span_columns, *counts], schema.names)

    renamed = rows.toDF(*(f"input_{i}" for i in range(len(rows.columns))))
    return map_batches(renamed, process_batches, schema)

"""SentencePiece encoding and decoding that distributes the work on a long document across many tasks.

A long text is split into chunks at fixed offsets, even mid-word. Each chunk yields a transfer matrix (see
:mod:`tickweave.llm.piece_lattice`). Their max-plus product is associative, which allows a parallel scan: an up-sweep
multiplies the matrices, a down-sweep finds the best state at every boundary, and each chunk is then encoded
independently. The ids match those from encoding the whole text at once.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tickweave.llm.frames import (
    make_row_udf,
    make_row_udf_with_setup,
    join_by_key,
    map_batches,
    row_key,
)
from tickweave.llm.piece_lattice import (
    Lattice,
    find_best_states,
    multiply_transfer_matrices,
)
from tickweave.sources.files import stash

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 2**14

# Number of matrices multiplied in one step of the scan.
FAN_IN = 64

_CHUNK_SCHEMA = "number long, text string, begin int, end int"
_MATRIX_TYPE = "array<array<double>>"
_CHUNK_KEY_COLUMNS = ["key", "number"]


@dataclass(frozen=True)
class PieceModel:
    """A serialised SentencePiece model, shipped in task closures, and the length of its longest piece."""

    data: bytes
    longest: int

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load the model file at ``path``, or the default model in ``TOKENIZER_DIR``."""
        data = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        model = SentencePieceProcessor(model_proto=data)
        return cls(
            data,
            max(
                len(model.id_to_piece(piece_id))
                for piece_id in range(model.get_piece_size())
            ),
        )

    def processor(self) -> SentencePieceProcessor:
        """Create a processor for encoding and decoding whole texts."""
        return SentencePieceProcessor(model_proto=self.data)

    def lattice(self) -> Lattice:
        """Create a lattice for encoding chunks."""
        return Lattice(self.data, self.longest)


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    fan_in: int = FAN_IN,
    verify: bool = False,
) -> DataFrame:
    """Add ``piece_ids``, the encoding of each full text. Texts that fit in one chunk are encoded without a shuffle.

    With ``verify``, also add ``round_trip``, which indicates whether the ids decode to the original text.

    Both are null for a null text, and an empty text has no pieces. Document ids may be null or duplicated. All rows and
    columns are preserved, except that existing columns with the output names are overwritten. If the model lacks byte
    fallback, a run of unknown characters produces one unknown piece for each chunk that it overlaps.
    """
    if chunk_chars < 1 or fan_in < 2:
        raise ValueError(
            "A chunk needs at least one character, and a step at least two matrices"
        )
    key = row_key(id_column, text_column)
    is_long = F.coalesce(F.length(text_column) > chunk_chars, F.lit(False))
    long_docs = docs.filter(is_long)
    chunks = stash(
        _split_into_chunks(
            long_docs.select(key.alias("key"), F.col(text_column).alias("text")),
            model,
            chunk_chars,
        )
    )

    transfer_udf = make_row_udf_with_setup(
        model.lattice,
        lambda lattice, *chunk: lattice.transfer(*chunk).tolist(),
        _MATRIX_TYPE,
    )
    matrices = stash(
        chunks.select(
            "key", "number", transfer_udf("text", "begin", "end").alias("matrix")
        )
    )
    states = _scan(
        matrices.dropDuplicates(_CHUNK_KEY_COLUMNS),
        matrices.agg(F.max("number")).first()[0] or 0,
        fan_in,
    )

    backtrace_udf = make_row_udf_with_setup(
        model.lattice, Lattice.backtrace, "array<int>"
    )
    encoded_chunk = F.struct(
        "number", backtrace_udf("text", "begin", "end", "entry", "leave").alias("ids")
    )
    # A single shuffle of the text distributes the chunks, deduplicates them and partitions them for the join.
    assembled = (
        chunks.dropDuplicates(_CHUNK_KEY_COLUMNS)
        .join(states, _CHUNK_KEY_COLUMNS)
        .select("key", encoded_chunk.alias("part"))
        .groupBy("key")
        .agg(F.flatten(F.sort_array(F.collect_list("part"))["ids"]).alias("piece_ids"))
    )
    if verify:
        # Decoding before the join would shuffle the ids again, so carry the text's digest through and compare after.
        joined = join_by_key(
            long_docs,
            key,
            assembled.withColumn("round_trip", F.col("key.digest")),
            "inner",
        )
        encoded_long_docs = joined.withColumn(
            "round_trip",
            F.xxhash64(decode_pieces("piece_ids", model)) == F.col("round_trip"),
        )
    else:
        encoded_long_docs = join_by_key(long_docs, key, assembled, "inner")

    def encode(
        processor: SentencePieceProcessor, text: str | None
    ) -> tuple[np.ndarray | None, bool | None]:
        ids = None if text is None else processor.encode_as_numpy(text)
        # Decode in the same UDF to avoid a second Python worker per task and serialising the ids to it.
        return ids, (
            processor.decode(ids) == text if verify and text is not None else None
        )

    encoded = make_row_udf_with_setup(
        model.processor, encode, "piece_ids array<int>, round_trip boolean"
    )(text_column)
    output_columns = {
        name: encoded[name]
        for name in (("piece_ids", "round_trip") if verify else ("piece_ids",))
    }
    return (
        docs.filter(~is_long)
        .drop(*output_columns)
        .withColumns(output_columns)
        .union(encoded_long_docs)
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. Null input returns null.

    The result is the model's normalised form of the text. In particular U+2581, its whitespace marker, becomes a space.
    """

    def decode(
        processor: SentencePieceProcessor, piece_ids: pa.Array | None
    ) -> str | None:
        return None if piece_ids is None else processor.decode(piece_ids.to_numpy())

    return make_row_udf_with_setup(
        model.processor, decode, "string", unpack=lambda scalar: scalar.values
    )(ids)


def encode_and_verify(
    docs: DataFrame,
    model: PieceModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with ``piece_ids``, ``round_trip`` and a ``pieces`` count, all null for a null text."""
    encoded = encode_pieces(docs, model, id_column, text_column, verify=True)
    return encoded.withColumn("pieces", F.array_size("piece_ids")).drop(text_column)


def _split_into_chunks(
    long_docs: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    """Normalise each text and split it into numbered chunks, with the maximum piece length of context on each side."""
    schema = StructType([long_docs.schema["key"], *StructType.fromDDL(_CHUNK_SCHEMA)])

    def split_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = model.processor()
        for batch in batches:
            for row_index, raw_text in enumerate(batch["text"]):
                text = processor.normalize(raw_text.as_py())
                begins = np.arange(0, max(len(text), 1), chunk_chars)
                ends, context_starts = np.minimum(
                    begins + chunk_chars, len(text)
                ), np.maximum(begins - model.longest, 0)
                chunks = [
                    text[start : end + model.longest]
                    for start, end in zip(context_starts, ends, strict=True)
                ]
                bounds = [
                    (offsets - context_starts).astype(np.int32)
                    for offsets in (begins, ends)
                ]
                keys = batch["key"].take(np.full(len(chunks), row_index))
                yield pa.record_batch(
                    [keys, np.arange(len(chunks)), chunks, *bounds], schema.names
                )

    return map_batches(long_docs, split_texts, schema)


def _scan(matrices: DataFrame, max_index: int, fan_in: int) -> DataFrame:
    """Return the best path's ``entry`` and ``leave`` states for each matrix, identified by ``key`` and ``number``."""
    blocks = matrices.groupBy(
        "key", F.floor(F.col("number") / fan_in).alias("number")
    ).agg(
        F.sort_array(F.collect_list(F.struct("number", "matrix")))["matrix"].alias(
            "matrices"
        )
    )
    if max_index < fan_in:
        block_states = blocks.withColumns(
            {"entry": F.lit(0), "leave": F.lit(None).cast("int")}
        )
    else:
        multiply_udf = make_row_udf(
            lambda block: multiply_transfer_matrices(
                _to_numpy_matrices(block)
            ).tolist(),
            _MATRIX_TYPE,
        )
        products = stash(
            blocks.select("key", "number", multiply_udf("matrices").alias("matrix"))
        )
        block_states = blocks.join(
            _scan(products, max_index // fan_in, fan_in), _CHUNK_KEY_COLUMNS
        )

    def find_transitions(
        block: list, entry_state: int, exit_state: int | None
    ) -> list[tuple[int, int]]:
        return list(
            pairwise(
                find_best_states(_to_numpy_matrices(block), entry_state, exit_state)
            )
        )

    transitions = make_row_udf(
        find_transitions, "array<struct<entry: int, leave: int>>"
    )("matrices", "entry", "leave")
    exploded = block_states.select(
        "key", "number", F.posexplode(transitions).alias("place", "step")
    )
    return exploded.select(
        "key", (F.col("number") * fan_in + F.col("place")).alias("number"), "step.*"
    )


def _to_numpy_matrices(block: list) -> list[np.ndarray]:
    return [np.array(matrix) for matrix in block]

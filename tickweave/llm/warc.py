"""Read and write WARC archives as DataFrames of payload chunks, so that no record has to fit in memory.

Each record is a separate gzip member, following the WARC convention. A manifest next to the archives lists segments
aligned to record boundaries, so that multiple tasks can read one archive in parallel. Only successful tasks commit to
the manifest, so orphaned archives from lost executors are never read.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickweave.llm import warc_format
from tickweave.llm.frames import resolve_file_system, map_batches
from tickweave.llm.warc_format import RESPONSE, REVISIT, escape_header_value
from tickweave.operators.joins import skew_join
from tickweave.sources.files import qualify_path, exists, make_folder, stash

CHUNK_BYTES = 2**16
SEGMENT_BYTES = 2**22
ARCHIVE_BYTES = 2**30

CHUNKS_SCHEMA = (
    "record_id string, chunk_number long, is_last boolean, data binary, bytes_so_far long, digest_so_far string, "
    "headers map<string, string>"
)

_MANIFEST = "manifest"
_SEGMENTS_SCHEMA = "archive string, offset long, length long"
_BATCH_BYTES = 2**22
_GZIP_WBITS = 31


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    media_type: str = "text/html; charset=utf-8",
    chunk_bytes: int = CHUNK_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, and ``html`` as text or bytes) to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a response,
    and its duplicates become revisit records that refer to it. Ties go to the larger URL, and null ids rank lowest.
    The page id is stored in the ``WARC-Page-ID`` header.

    A null payload is written as empty. A null or empty URL becomes ``about:blank``. Fully duplicate rows are all
    written, with the same record id. Empty input produces no archives, and other columns are ignored.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    make_folder(spark, folder)
    captures = pages.select(
        "page_id",
        F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")).alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn(
        "capture", F.struct("page_id", "url", F.sha2("payload", 256).alias("content"))
    )
    hashed_captures = captures.selectExpr(
        "capture", "length(payload) AS size", "sha1(payload) AS sha1", "payload"
    )

    revisits = stash(
        _find_revisits(
            hashed_captures.where(F.col("size") >= min_revisit_bytes).drop("payload")
        )
    )
    max_offset = F.greatest(F.length("payload") - 1, F.lit(0))
    response_chunks = (
        hashed_captures.join(revisits.select("capture"), "capture", "anti")
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), max_offset, F.lit(chunk_bytes)))
        )
        .withColumn("data", F.substr("payload", F.col("start") + 1, F.lit(chunk_bytes)))
        .withColumn("is_last", F.col("size") - F.col("start") <= chunk_bytes)
        .drop("payload")
    )
    revisit_chunks = revisits.withColumns(
        {"start": F.lit(0), "data": F.lit(b""), "is_last": F.lit(True)}
    )
    chunks = response_chunks.unionByName(
        revisit_chunks, allowMissingColumns=True
    ).select(
        _record_id(F.col("capture")).alias("record_id"),
        F.col("capture.page_id").cast("string").alias("page_id"),
        "capture.url",
        F.when(F.col("original").isNotNull(), _record_id(F.col("original"))).alias(
            "original_id"
        ),
        F.col("original.url").alias("original_url"),
        *("size", "sha1", "start", "data", "is_last"),
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch.slice(i, 64).to_pylist()
        )
        gzip_chunks = _compress_chunks(rows, warc_date, media_type)
        for first_chunk in gzip_chunks:
            segments = _write_archive(
                chain([first_chunk], gzip_chunks), folder, segment_bytes, archive_bytes
            )
            yield pa.RecordBatch.from_pylist(segments)

    map_batches(chunks, write_partition, _SEGMENTS_SCHEMA).write.parquet(
        f"{folder}/{_MANIFEST}"
    )


def read_warc_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder of archives into :data:`CHUNKS_SCHEMA` rows, each with at most ``chunk_bytes`` of payload.

    ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) are cumulative, so the last chunk has the size and digest of
    the full payload. An empty payload produces one empty chunk. Header names are lowercased.

    Without a manifest, every ``.warc`` and ``.warc.gz`` file is read, each by a single task. A corrupt archive raises
    an error.
    """
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/{_MANIFEST}"):
        segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{folder}/{_MANIFEST}")
    else:
        files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
        file_name = F.url_decode(
            F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B"))
        )
        segments = files.select(
            file_name.alias("archive"), F.lit(0).alias("offset"), "length"
        )
    arrow_schema = to_arrow_schema(StructType.fromDDL(CHUNKS_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for segment in (segment for batch in batches for segment in batch.to_pylist()):
            for chunk in _read_segment(folder, chunk_bytes=chunk_bytes, **segment):
                rows.append(chunk)
                buffered_bytes += len(chunk["data"]) + sum(
                    map(len, chunk["headers"].values())
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Segment rows are tiny but expensive to process, so set the partition count explicitly.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return segments.repartition(num_partitions, "archive", "offset").mapInArrow(
        read_partition, CHUNKS_SCHEMA
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the ``payload_bytes`` and ``payload_digest`` computed while reading.

    A revisit takes both values from the response it refers to, and that response's page id as ``refers_to``; all are
    null if the response is missing from ``chunks``. ``digest_matches`` compares the computed digest with the one
    declared in the record's header.
    """
    headers = F.col("headers")
    records = stash(
        chunks.where("is_last").select(
            "record_id",
            headers["warc-type"].alias("record_type"),
            headers["warc-page-id"].alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-refers-to"].alias("original_id"),
            headers["warc-payload-digest"].alias("stated"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    stat_cols = ("payload_bytes", "payload_digest")
    stored = records.where(~is_revisit)
    originals = stored.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *stat_cols,
    )
    revisits = records.where(is_revisit).drop(*stat_cols)
    resolved = skew_join(
        revisits,
        originals.dropDuplicates(["original_id"]),
        "original_id",
        "record_id",
        "left",
    )
    return (
        stored.unionByName(resolved, allowMissingColumns=True)
        .withColumn(
            "digest_matches",
            F.col("stated") == F.concat(F.lit("sha1:"), "payload_digest"),
        )
        .drop("original_id", "stated")
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return the captures with a duplicate payload, each with the ``original`` capture that stores it.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    keyed_captures = stash(captures.withColumn("content", F.col("capture.content")))
    grouped = keyed_captures.groupBy("content").agg(
        F.max("capture").alias("original"), F.count("*").alias("copies")
    )
    originals = grouped.where(F.col("copies") > 1).drop("copies")
    joined = skew_join(keyed_captures, originals, "content", "capture")
    return joined.where(F.col("capture") != F.col("original")).drop("content")


def _record_id(capture: Column) -> Column:
    """Derive a deterministic UUID from a capture, so that a revisit can reference its response without a lookup."""
    hex_digest = F.sha2(F.to_json(capture), 256)
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).+", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _compress_chunks(
    chunks: Iterable[dict], warc_date: str, media_type: str
) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(compressed_bytes, ends_record)`` for each chunk row."""
    compressor = None
    for chunk in chunks:
        data = chunk["data"]
        if chunk["start"] == 0:
            compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
            data = (
                warc_format.build_record_header(
                    _build_header_fields(chunk, warc_date), media_type, chunk["size"]
                )
                + data
            )
        if chunk["is_last"]:
            yield compressor.compress(
                data + warc_format.RECORD_END
            ) + compressor.flush(), True
        else:
            yield compressor.compress(data), False


def _build_header_fields(chunk: dict, warc_date: str) -> dict[str, str | None]:
    fields = {
        "WARC-Type": REVISIT if chunk["original_id"] else RESPONSE,
        "WARC-Record-ID": chunk["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": escape_header_value(chunk["url"]),
        "WARC-Page-ID": escape_header_value(chunk["page_id"]),
        "WARC-Payload-Digest": f"sha1:{warc_format.encode_base32(bytes.fromhex(chunk['sha1']))}",
    }
    if chunk["original_id"]:
        fields |= {
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": chunk["original_id"],
            "WARC-Refers-To-Target-URI": escape_header_value(chunk["original_url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    return fields


def _write_archive(
    chunks: Iterator[tuple[bytes, bool]],
    folder: str,
    segment_bytes: int,
    max_bytes: int,
) -> list[dict]:
    """Write records to a new archive until the input ends or it reaches ``max_bytes``, and return its segments."""
    archive = f"{uuid.uuid4().hex}.warc.gz"
    offsets = [0]
    bytes_written = 0
    fs, path = resolve_file_system(folder)
    with fs.open_output_stream(
        f"{path}/{archive}", compression=None, buffer_size=2**20
    ) as sink:
        for data, ends_record in chunks:
            bytes_written += sink.write(data)
            if ends_record and bytes_written >= max_bytes:
                break
            if ends_record and bytes_written - offsets[-1] >= segment_bytes:
                offsets.append(bytes_written)
    bounds = zip(offsets, [*offsets[1:], bytes_written], strict=True)
    return [
        {"archive": archive, "offset": start, "length": end - start}
        for start, end in bounds
        if end > start
    ]


def _read_segment(
    folder: str, archive: str, offset: int, length: int, chunk_bytes: int
) -> Iterator[dict]:
    fs, path = resolve_file_system(folder)
    with fs.open_input_file(f"{path}/{archive}") as file:
        raw_stream = io.BufferedReader(file.get_stream(offset, length), 2**20)
        stream = (
            gzip.GzipFile(fileobj=raw_stream) if archive.endswith(".gz") else raw_stream
        )
        yield from warc_format.read_chunks(stream, chunk_bytes)

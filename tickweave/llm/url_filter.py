"""URL allowlists and blocklists, stored as sorted digest arrays that executors memory-map.

A rule is a host and a path prefix. Its key is their concatenation, and its digest is the key's XXH64. The entry for a
bare host also stores its rules' path lengths, so a URL costs one lookup per host label plus, for listed hosts only,
one per path length. Workers on the same machine share the mapped pages, and no URLs are shuffled.
"""

import math
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickweave.llm.frames import resolve_file_system
from tickweave.sources.files import qualify_path, make_folder, new_scratch_path, stash

ALLOW, BLOCK = "allow", "block"

# Target number of entries per index partition. Each partition is sorted and written by one task.
PART_ENTRIES = 1_000_000

# Every executor keeps a copy of the index on local disk. This limit allows a few hundred million rules.
MAX_INDEX_BYTES = 16 * 2**30

# Upper bound on the length of a domain name.
MAX_HOST_LENGTH = 255

# Must match the seed of Spark's xxhash64.
_SEED = 42
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MATCH = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


@dataclass(frozen=True)
class UrlIndex:
    """The files of a URL rule index, hash-partitioned by digest modulo the number of files."""

    files: tuple[str, ...]
    size: int


def build_url_index(
    rules: DataFrame, folder: str | None = None, part_entries: int = PART_ENTRIES
) -> UrlIndex:
    """Write an index of ``rules`` (``host``, ``path``, ``verdict``) to a folder accessible to all executors.

    A null or empty path matches the whole host. If rules differ only in verdict, ``block`` takes precedence. Rules
    with a missing or overlong host, an unknown verdict or a path that does not start with ``/`` are dropped.
    """
    spark = rules.sparkSession
    folder = qualify_path(spark, folder or new_scratch_path(spark))
    make_folder(spark, folder)
    entries = stash(_build_index_entries(rules))
    num_parts = math.ceil(entries.count() / part_entries)

    def write_partition(partition: pa.Table) -> pa.Table:
        # Use a unique file name so that another task attempt cannot overwrite the successful attempt's output.
        uri = f"{folder}/urls-{uuid.uuid4().hex}.arrow"
        fs, path = resolve_file_system(uri)
        sorted_entries = (
            partition.drop_columns("part").sort_by("digest").combine_chunks()
        )
        with fs.open_output_stream(path) as sink, pa.ipc.new_file(
            sink, sorted_entries.schema
        ) as writer:
            writer.write_table(sorted_entries)
        return pa.table(
            {
                "part": partition["part"][:1],
                "uri": [uri],
                "size": [sorted_entries.nbytes],
            }
        )

    partitioned = entries.withColumn(
        "part", F.pmod("digest", F.lit(max(num_parts, 1)))
    ).groupBy("part")
    manifest = partitioned.applyInArrow(
        write_partition, "part long, uri string, size long"
    ).collect()
    files = {row.part: row.uri for row in manifest}
    return UrlIndex(
        tuple(files.get(part, "") for part in range(num_parts)),
        sum(row.size for row in manifest),
    )


def classify_urls(
    rows: DataFrame, index: UrlIndex, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, longest matching ``rule`` and ``verdict`` (``default`` if no rule matches).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path runs from there
    to ``?`` or ``#``. A rule matches its host and all subdomains if its path is a prefix of the URL's path. Ties
    between rules of equal length go to the longer host.

    A URL that is null, empty or has no ``://`` gets an empty host and path, and no rule. URLs are never truncated.
    All rows are preserved, including duplicates. Existing columns named like the four output columns are overwritten.
    """
    if index.size > MAX_INDEX_BYTES:
        raise ValueError(
            f"An index of {index.size} bytes is too large for every executor's disk; split the list"
        )
    for uri in filter(None, index.files):
        rows.sparkSession.sparkContext.addFile(uri)

    @F.arrow_udf("rule string, verdict string")
    def find_longest_rule(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        digests = DigestArrays(
            [uri and SparkFiles.get(uri.rpartition("/")[2]) for uri in index.files]
        )
        for hosts, paths in batches:
            yield pa.array(
                _match_longest_rules(digests, hosts.to_pylist(), paths.to_pylist()),
                _MATCH,
            )

    url = F.coalesce(F.col(url_column), F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    return (
        rows.withColumns({"host": host, "path": path})
        .withColumn("rule", find_longest_rule("host", "path"))
        .withColumns(
            {
                "rule": F.col("rule.rule"),
                "verdict": F.coalesce("rule.verdict", F.lit(default)),
            }
        )
    )


class DigestArrays:
    """Index partitions memory-mapped from local files. An empty path denotes an empty partition."""

    def __init__(self, paths: list[str]):
        self._count = max(len(paths), 1)
        self._parts = {
            n: pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
            for n, path in enumerate(paths)
            if path
        }

    def find(self, keys: list[str]) -> Iterator[tuple[int, dict]]:
        """Yield the position in ``keys`` and the index entry for each key found."""
        digests = np.array(
            [xxh64_intdigest(key.encode(), _SEED) for key in keys], np.uint64
        ).view(np.int64)
        lookup_keys = pa.array(keys, pa.string())
        part_ids = digests % self._count
        for part_id, part in self._parts.items():
            stored = part["digest"].to_numpy()
            pending = np.flatnonzero(part_ids == part_id)
            offsets = np.searchsorted(stored, digests[pending])
            # Keys with colliding hashes are adjacent, so scan forward until the key matches or the digest changes.
            while pending.size:
                same_digest = (offsets < len(stored)) & (
                    stored.take(offsets, mode="clip") == digests[pending]
                )
                pending = pending[same_digest]
                offsets = offsets[same_digest]
                same_key = pc.equal(
                    part["key"].take(offsets), lookup_keys.take(pending)
                ).to_numpy(zero_copy_only=False)
                yield from zip(
                    pending[same_key].tolist(),
                    part.take(offsets[same_key]).to_pylist(),
                    strict=True,
                )
                pending = pending[~same_key]
                offsets = offsets[~same_key] + 1


def _match_longest_rules(
    digests: DigestArrays, hosts: list[str], paths: list[str]
) -> list[tuple[str, str] | None]:
    domains = [
        (row, domain)
        for row, host in enumerate(hosts)
        for domain in _iter_domain_suffixes(host)
    ]
    probes = []
    for position, entry in digests.find([domain for _, domain in domains]):
        row, domain = domains[position]
        prefix_lengths = (
            length for length in entry["path_lengths"] if length <= len(paths[row])
        )
        probes += [
            (len(domain) + length, len(domain), row, domain + paths[row][:length])
            for length in prefix_lengths
        ]
    probes.sort()
    matches = [None] * len(hosts)
    for position, entry in sorted(
        digests.find([key for *_, key in probes]), key=lambda hit: hit[0]
    ):
        matches[probes[position][2]] = (entry["key"], entry["verdict"])
    return matches


def _iter_domain_suffixes(host: str) -> Iterator[str]:
    """Yield the host's domain suffixes from shortest to longest, up to ``MAX_HOST_LENGTH`` characters."""
    start = len(host)
    while start > 0:
        start = host.rfind(".", 0, start - 1) + 1
        if len(host) - start > MAX_HOST_LENGTH:
            return
        yield host[start:]


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Return one row per key with its rule's verdict and, for a bare host, the path lengths of all its rules."""
    valid_rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).filter(
        F.length("host").between(1, MAX_HOST_LENGTH)
        & F.col("verdict").isin(ALLOW, BLOCK)
        & F.left("path", F.lit(1)).isin("", "/")
    )
    verdicts = valid_rules.select(F.concat("host", "path").alias("key"), "verdict")
    path_lengths = valid_rules.select(
        F.col("host").alias("key"), F.length("path").alias("path_length")
    )
    return (
        verdicts.unionByName(path_lengths, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            F.collect_set("path_length").alias("path_lengths"),
        )
        .withColumn("digest", F.xxhash64("key"))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

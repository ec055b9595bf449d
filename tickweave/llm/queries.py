"""Queries that run each operator on its full input table in a corpus directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm import corpus
from tickweave.llm.corpus import read_table
from tickweave.llm.decontamination import mark_contamination
from tickweave.llm.language import identify_languages
from tickweave.llm.neighbours import find_nearest_neighbours
from tickweave.llm.pieces import PieceModel, encode_and_verify
from tickweave.llm.sharding import assign_shards
from tickweave.llm.simhash import find_near_duplicate_groups
from tickweave.llm.token_counts import (
    SENTENCE_END,
    Vocabulary,
    count_tokens_per_section,
)
from tickweave.llm.toxicity import score_toxicity
from tickweave.llm.url_filter import ALLOW, BLOCK, build_url_index, classify_urls
from tickweave.llm.warc import describe_records, read_warc_chunks, write_warc
from tickweave.sources.files import new_scratch_path

NUM_SHARDS = 40

# Per-document overhead in a shard: eight bytes for the id and eight for the length.
RECORD_OVERHEAD = 16

# (host, path prefix, verdict)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign all documents, ordered by id, to shards of nearly equal byte size.

    ``text_crc32`` lets shard readers verify each text. ``grown_shard`` is null because adding a shard recomputes every
    boundary when shards are balanced by bytes.
    """
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD
        ).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    sharded = assign_shards(doc_sizes, "doc_id", F.col("size"), num_shards).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )
    return sharded.select(
        *doc_sizes.columns, "shard", "slot", "grown_shard", "byte_offset"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: tuple[tuple[str, str, str], ...] = URL_RULES,
) -> DataFrame:
    """Allow or block every page by its URL. Pages that match no rule are allowed."""
    index = build_url_index(
        spark.createDataFrame(list(rules), "host string, path string, verdict string")
    )
    classified = classify_urls(read_table(spark, data_dir, "pages"), index)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs,
        corpus.fit_corpus_toxicity_model(docs, read_table(spark, data_dir, "labels")),
    )
    return scored.select(
        "doc_id", corpus.is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find the ``k`` nearest neighbours of every embedding whose id is a multiple of :data:`QUERY_STRIDE`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, k
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document into SentencePiece ids and check whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_verify(docs, PieceModel.load(model_path))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and flag the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    identified = identify_languages(docs, corpus.fit_corpus_language_model(docs))
    return identified.select(
        "doc_id", corpus.is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination, reporting the matched item and its position."""
    marked = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked.select(
        "doc_id", "contaminated", "item_id", "substitutions", "first_word", "end_word"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read the records back and return their metadata."""
    output_dir = output_dir or new_scratch_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return describe_records(read_warc_chunks(spark, output_dir)).select(
        F.col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long"),
        "digest_matches",
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Count tokens per sentence in every document, so it can be split at sentence boundaries to fit a context window.

    A token that spans a sentence boundary is assigned to the sentence that contains most of its characters.
    """
    return count_tokens_per_section(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(ranks_path),
        SENTENCE_END,
    )

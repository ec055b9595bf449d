"""Validate queries on the sample tables against reference SQL, brute force, round trips or held-out labels."""

import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.test_neighbours import brute_force_knn, compute_recall
from tests.llm.test_simhash import reference_components
from tests.llm.test_warc import digest
from tests.support import assert_same_rows, data_dir, collect_rows
from tickweave.llm import queries, sql
from tickweave.llm.pieces import PieceModel
from tickweave.llm.simhash import fingerprint
from tickweave.llm.words import tokenise_words


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def column(folder, table_name, column_name):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(
        sorted(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))
    )


def run_sql(folder, table_name, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(statement).to_arrow_table()


def test_document_shards(spark, folder):
    result_df = queries.document_shards(spark, folder)
    expected = run_sql(folder, "documents", sql.SHARD_LAYOUT)
    assert_same_rows(result_df.select(expected.column_names), expected)
    checksums = [
        (doc_id, zlib.crc32(text.encode()))
        for doc_id, text in column(folder, "documents", "text").items()
    ]
    assert collect_rows(result_df, "doc_id", "text_crc32") == checksums


def test_url_verdicts(spark, folder):
    assert_same_rows(
        queries.url_verdicts(spark, folder), run_sql(folder, "pages", sql.URL_VERDICTS)
    )


def test_toxicity_scores(spark):
    labels = column(data_dir("sf0.1"), "labels", "toxic")
    actual = collect_rows(
        queries.toxicity_scores(spark, data_dir("sf0.1")).filter("held_out"),
        "doc_id",
        "predicted",
    )
    assert [doc_id for doc_id, _ in actual] == [
        doc_id for doc_id in range(10_000) if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert (
        np.mean([predicted for doc_id, predicted in actual if labels.get(doc_id) == 1])
        > 0.9
    )
    assert (
        np.mean([predicted for doc_id, predicted in actual if labels.get(doc_id) == 0])
        < 0.01
    )


def test_embedding_neighbours(spark, folder):
    vectors = np.array(list(column(folder, "embeddings", "embedding").values()))
    actual = collect_rows(queries.embedding_neighbours(spark, folder))
    assert (
        compute_recall(actual, brute_force_knn(vectors, range(0, len(vectors), 20), 20))
        >= 0.9
    )


def test_piece_encodings(spark, folder):
    encode = PieceModel.load().processor().encode
    expected = [
        (doc_id, encode(text), True)
        for doc_id, text in column(folder, "documents", "text").items()
    ]
    assert (
        collect_rows(
            queries.piece_encodings(spark, folder), "doc_id", "piece_ids", "round_trip"
        )
        == expected
    )


def test_document_languages(spark, folder):
    labels = column(folder, "documents", "lang")
    actual = collect_rows(
        queries.document_languages(spark, folder).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert [doc_id for doc_id, _ in actual] == [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert np.mean([labels[doc_id] == predicted for doc_id, predicted in actual]) > 0.98


def test_simhash_groups(spark, folder):
    fingerprints = [
        fingerprint(text) % 2**64
        for text in column(folder, "documents", "text").values()
    ]
    components = reference_components(set(fingerprints), 4)
    expected = [
        (doc_id, f"{value:016x}", min(map(fingerprints.index, components[value])))
        for doc_id, value in enumerate(fingerprints)
    ]
    assert collect_rows(queries.simhash_groups(spark, folder)) == expected


def test_benchmark_overlaps(spark, folder):
    items = [
        " ".join(tokenise_words(text))
        for text in column(folder, "benchmark", "text").values()
    ]
    texts = {
        doc_id: " ".join(tokenise_words(text))
        for doc_id, text in column(folder, "documents", "text").items()
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert (
        collect_rows(
            queries.benchmark_overlaps(spark, folder), "doc_id", "contaminated"
        )
        == expected
    )


def test_archived_pages(spark, folder):
    payloads = {
        page_id: html.encode()
        for page_id, html in column(folder, "pages", "html").items()
    }
    actual = collect_rows(
        queries.archived_pages(spark, folder),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == [
        (page_id, len(payload), digest(payload))
        for page_id, payload in payloads.items()
    ]


def test_sentence_token_counts(spark, folder):
    counts_by_doc = queries.sentence_token_counts(spark, folder).groupBy("doc_id")
    totals_df = counts_by_doc.agg(
        F.sum(F.col("end") - F.col("start")), F.sum("tokens") == F.max("doc_tokens")
    ).toDF("a", "b", "c")
    assert collect_rows(totals_df) == [
        (doc_id, len(text), True)
        for doc_id, text in column(folder, "documents", "text").items()
    ]

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import generate_text
from tests.support import to_arrow_table, collect_rows
from tickweave.llm.pieces import PieceModel
from tickweave.sources.files import stash

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, score string, key string, stratum string, pieces string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(corpus_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_drops_exactly_the_expected_rows(spark, tmp_path):
    item = generate_text("item", 20)
    long_text = generate_text("long", 30_000)
    clean_rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id, lang in enumerate(["en", "fr", "de"] * 100)
    ]
    clean_rows += [(300, long_text, None), (None, generate_text("unnamed", 60), "en")]
    dropped_by_stage = {
        "language_id": [(400, None, "en"), (401, "", "en"), (402, "1 2 3", None)],
        # "blorp" is a synthetic stand-in for a toxic word.
        "toxicity": [
            (doc_id, f"{generate_text(doc_id, 60)} blorp", "en")
            for doc_id in range(500, 540)
        ],
        "simhash_near_dedup": [
            clean_rows[1],
            (601, clean_rows[2][1].replace(" ", "\n"), "de"),
            (602, f"{long_text} ed", "en"),
        ],
        "benchmark_decontamination": [(700, f"{generate_text(700, 60)} {item}", "en")],
    }
    remaining_rows = clean_rows + [
        row for rows in dropped_by_stage.values() for row in rows
    ]
    labels = [
        (doc_id, int(doc_id >= 500))
        for doc_id in (*range(0, 300, 2), *range(500, 540, 2))
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=remaining_rows, labels=labels, benchmark=[(1, item)]
    )

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stash(stage(spark, docs, corpus_dir))
        for row in dropped_by_stage[name]:
            remaining_rows.remove(row)
        assert filtered_df.dtypes == docs.dtypes
        assert sorted(
            collect_rows(filtered_df, "doc_id", "text", "lang"), key=repr
        ) == sorted(remaining_rows, key=repr), name
        docs = filtered_df
    encoded = collect_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir), "doc_id", "piece_ids"
    )
    encode = PieceModel.load().processor().encode
    assert dict(encoded) == {doc_id: encode(text) for doc_id, text, _ in remaining_rows}


def test_handles_empty_corpus(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []

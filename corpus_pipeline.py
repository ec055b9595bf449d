"""Preprocess raw documents into token ids for model training.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage except the last
filters rows and preserves the schema. Ids may be null or duplicated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickweave.llm import corpus
from tickweave.llm.decontamination import drop_contaminated
from tickweave.llm.language import keep_languages
from tickweave.llm.pieces import PieceModel, encode_and_verify
from tickweave.llm.simhash import drop_near_duplicates
from tickweave.llm.toxicity import drop_toxic
from tickweave.session import build_session
from tickweave.sources.files import drop_scratch_tables, stash


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently identified as a corpus language."""
    return keep_languages(docs, corpus.fit_corpus_language_model(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept, and nothing is dropped without labels."""
    return drop_toxic(
        docs,
        corpus.fit_corpus_toxicity_model(
            docs, corpus.read_table(spark, sf_dir, "labels")
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each group of exact and near duplicates. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, corpus.read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``piece_ids`` and verify the decoding round trip. Null text produces null ids."""
    return encode_and_verify(docs, PieceModel.load())


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory, materialising each stage's output as Parquet."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = stash(stage(spark, docs, sf_dir))
        drop_scratch_tables(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids that are fit for training."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result as Parquet"
    )
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

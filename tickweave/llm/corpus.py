"""Helpers for reading a corpus directory and training models on it.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) for some documents, ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.language import LanguageModel, train_language_model
from tickweave.llm.toxicity import ToxicityModel, train_toxicity_on_labels


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_language_holdout() -> Column:
    """Return true for the quarter of documents held out from language model training for evaluation."""
    return _assign_fold(4) == 2


def is_toxicity_holdout() -> Column:
    """Return true for the third of documents held out from toxicity model training for evaluation."""
    return _assign_fold(3) == 1


def fit_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents, excluding the holdout set."""
    return train_language_model(docs.filter(~is_language_holdout()))


def fit_corpus_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the documents and labels, excluding the holdout set."""
    is_training = ~is_toxicity_holdout()
    return train_toxicity_on_labels(
        docs.filter(is_training), labels.filter(is_training)
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds

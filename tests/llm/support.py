"""Helpers for building small test corpora. All texts, insults, URLs and corrupt archives in the tests are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import to_arrow_table

DOCS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "en": "th ing er wh ly sh ed ea",
    "de": "sch ung ei ch keit ü tz ver",
    "nl": "ij oe aa sch lijk ee ver ui",
    "fr": "eau é oi ment eux è ier que",
    "es": "ción ll os ñ ado ue rr mente",
    "xx": "ка ло ми ту ре жи по да",
}


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, padding missing trailing values with nulls."""
    return spark.createDataFrame(to_arrow_table(rows, schema))


def generate_words(seed: object, count: int, language: str = "en") -> list[str]:
    """Generate synthetic words from the given language's syllables."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language].split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: object, count: int, language: str = "en") -> str:
    """Generate a text of ``count`` synthetic words."""
    return " ".join(generate_words(seed, count, language))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

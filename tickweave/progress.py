"""Job progress reporting. Output goes to stderr so that it is visible without any logging configuration."""

import sys

from pyspark.sql import DataFrame


def report(message: str) -> None:
    """Write a progress message to stderr."""
    sys.stderr.write(f"{message}\n")


def preview_rows(title: str, df: DataFrame) -> None:
    """Collect a small DataFrame and write it to stderr under a title."""
    report(
        f"{title}:\n{df.toArrow().to_pandas().to_string(index=False, max_colwidth=80)}"
    )

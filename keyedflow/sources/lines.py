"""Text files as one record per line.

Lines are split on line feeds only, so carriage returns, tabs and other blanks
stay in the data, and an empty line is an empty string. The schema is explicit
(one string column), so nothing is inferred from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedflow.sources.sinks import save_attempt

LINE_SCHEMA = "text string"


def read_lines(spark: SparkSession, path: str, column: str = "text") -> DataFrame:
    """Every line of the text files under ``path``, unchanged, as column ``column``."""
    return spark.read.schema(f"{column} string").option("lineSep", "\n").text(path)


def stream_lines(spark: SparkSession, path: str, column: str = "text") -> DataFrame:
    """The same, as a stream over files arriving in ``path``."""
    return spark.readStream.schema(f"{column} string").option("lineSep", "\n").text(path)


def write_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one column as UTF-8 text files, a line feed after each value; returns their folder."""
    return save_attempt(df.sparkSession, df.select(column).write.option("lineSep", "\n"), path, "text")

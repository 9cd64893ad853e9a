"""CSV staging of flat tables: written with a header, read back with every column as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Whitespace is data here: leading and trailing spaces must survive the trip.
# NULL is written as the \N marker so that it stays distinct from an empty text.
CSV_OPTIONS = {
    "nullValue": "\\N",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_stage(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV parts; every value is quoted so that commas,
    quotes and newlines inside text survive; NULL is written as ``\\N``, and text that
    looks like it gets one more backslash in front."""
    df = df.select(*[F.regexp_replace(F.col(f"`{name}`"), r"^(\\+N)\z", r"\\$1").alias(name) if kind == "string" else F.col(f"`{name}`")
                     for name, kind in df.dtypes])
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("quoteAll", "true").csv(path))


def read_csv_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a staged CSV with every column as text (no type inference)."""
    staged = (spark.read.options(**CSV_OPTIONS)
              .option("multiLine", "true").option("inferSchema", "false")
              .csv(path))
    return staged.select(*[F.regexp_replace(F.col(f"`{c}`"), r"^\\(\\+N)\z", "$1").alias(c) for c in staged.columns])

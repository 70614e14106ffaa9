"""Comma-separated feed files: writing them with a header and staging them back as text.

Fields holding a comma, a double quote or a line break are quoted with inner
quotes doubled. Null is written as an empty field and an empty string as a
quoted empty field (``""``), so staging can tell them apart and a round trip
gives back exactly the rows written.

Spark's reader compares ``nullValue`` with a field after removing its quotes,
so staging sets it to a single NUL character, which a text feed does not hold
as a whole field; the parser itself reads an unquoted empty field as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.ordering import number_rows

# Never equals a staged field; unquoted empty fields still read as null.
STAGE_NULL_VALUE = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write ``df`` as CSV files with a header under ``path`` (replacing it)."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS).option("lineSep", line_sep)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def stage_csv(spark: SparkSession, path: str, columns: list[str], table_name: str) -> DataFrame:
    """All-text rows of the CSV files under ``path``, bound by position.

    The header is skipped, quoted fields may hold commas and line breaks, and
    nothing is cast. Files are read whole (multi-line records cannot be split),
    so each file is one task; line numbers follow file name, then position.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = (
        spark.read.schema(schema)
        .option("header", "true").option("multiLine", "true")
        .option("quote", '"').option("escape", '"')
        .option("nullValue", STAGE_NULL_VALUE).option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
        .withColumn("_file", F.input_file_name())
        .withColumn("_in_file", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    numbered = number_rows(rows, [F.col("_file").asc(), F.col("_in_file").asc()], "line_number")
    return numbered.select(
        F.lit(table_name).alias("table_name"), "line_number",
        F.array(*[F.col(c) for c in columns]).alias("fields"),
    )


def count_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Number of data records in the CSV files under ``path``."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema).option("header", "true").option("multiLine", "true")
        .option("quote", '"').option("escape", '"').csv(path)
        .agg(F.count(F.lit(1)).alias("data_lines"))
    )

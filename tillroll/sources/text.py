"""Delimited-text export and import of clean tables.

The export is comma-separated with a header; text is quoted when it holds a
comma, quote or line break, quotes are doubled, NULL is an empty field and
empty text a quoted empty field.  Reading an export back by header with the
declared types reproduces the rows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true"}
# On read, only an unquoted empty field is NULL and a quoted empty field is empty text: Spark compares
# every field with nullValue, so nullValue is set to a NUL character, which exported text never holds.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV part files into ``folder``, replacing an earlier export."""
    # Spark trims text on writing unless told otherwise.
    spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.write.mode("overwrite").options(**CSV_OPTIONS, **spaces).option("emptyValue", '""').csv(folder)


def read_csv_typed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an export back by header name and cast each column to ``schema``'s type."""
    raw = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(folder)
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read a staged text table with column types inferred from its contents (an extra pass over the data)."""
    return spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(folder)


def header_line(spark: SparkSession, folder: str, columns: list[str]) -> str:
    """The header line as written: the first line of any part file of the export."""
    first = spark.read.text(folder).limit(1).collect()
    return first[0][0] if first else ",".join(columns)

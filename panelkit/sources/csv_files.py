"""CSV loading and export.

Exports are written with a header in every file, UTF-8, comma separated, with any field
holding a comma, quote or line break quoted and inner quotes doubled.  NULL is written as
an empty unquoted field and empty text as ``""``, so the two stay distinguishable when
the files are read back with :func:`read_csv`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` as a new CSV folder; an existing folder is an error, never appended to.

    :func:`read_csv` also reads files with a ``compression`` such as ``gzip``.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path, compression=compression)


# When reading, an unquoted empty field is NULL and a quoted one (``""``) is empty text.
# The parser hands unquoted empty fields over as the null token, so that token must be
# one no real field holds.
READ_NULL_TOKEN = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read CSV by position into ``schema``; a malformed row fails the read.

    Where no text holds a line break, ``multi_line=False`` lets many tasks share a large file.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("nullValue", READ_NULL_TOKEN)
        .option("emptyValue", "")
        .option("enforceSchema", "true")
        .csv(path)
    )

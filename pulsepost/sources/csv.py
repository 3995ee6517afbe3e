"""The header-less labelled corpus as Latin-1 CSV.

Fields holding a comma, quote or line break are quoted and inner quotes are
doubled; NULL is an empty unquoted field and the empty string is ``""``.
Reading uses the declared six-column schema (no inference pass) and
``multiLine`` so a quoted line break never splits a row; each file is then
read by one task, so write the corpus as many files for parallel reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsepost.schemas import CORPUS

_COMMON = {"header": "false", "quote": '"', "escape": '"', "encoding": "ISO-8859-1", "sep": ","}


def read_labelled_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", multi_line: bool = True) -> DataFrame:
    opts = dict(_COMMON, encoding=encoding, multiLine=str(multi_line).lower(), mode="PERMISSIVE")
    opts.update({"nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return spark.read.schema(CORPUS).options(**opts).csv(path)


def write_labelled_csv(df: DataFrame, path: str, encoding: str = "ISO-8859-1") -> None:
    """Write the six corpus columns as header-less CSV, replacing ``path``."""
    opts = dict(_COMMON, encoding=encoding)
    opts.update({"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "quoteAll": "false"})
    df.select([f.name for f in CORPUS.fields]).write.mode("overwrite").options(**opts).csv(path)

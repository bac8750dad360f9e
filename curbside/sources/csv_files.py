"""CSV export and import of warehouse rows without losing anything.

Spark's CSV writer trims leading and trailing spaces by default and writes
NULL and empty text alike; both are turned off here.  NULL is written as an
unquoted empty field and empty text as a quoted empty string, values are
quoted and escaped with a doubled quote, timestamps keep microseconds and
doubles are written in their shortest exact form, so reading the files back
with the same schema gives the same rows.  Rows are stacked file after file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "multiLine": "true",
}


def write_csv(df: DataFrame, folder: str, split_by: Column | None = None, files_per_split: int = 1) -> None:
    """Write rows as headed CSV files; with ``split_by``, one folder (of files) per value."""
    writer_df = df
    if split_by is not None:
        key = split_by.alias("_split")
        writer_df = df.withColumn("_split", key)
        if files_per_split == 1:
            writer_df = writer_df.repartition("_split")
        else:
            salt = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_split))
            writer_df = writer_df.repartition("_split", salt)
    writer = writer_df.write.mode("errorifexists").options(**_OPTIONS)
    if split_by is not None:
        writer = writer.partitionBy("_split")
    writer.csv(folder)


# A quoted empty field is read as this marker (it cannot occur in text) and
# turned back into empty text, while an unquoted empty field stays NULL.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read every CSV file under ``folder`` with a declared schema."""
    raw = (
        spark.read.schema(schema)
        .options(**_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("mode", "FAILFAST")
        .csv(folder)
    )
    cols = [
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)

"""CSV files for people: written so that every character and every null survives, and read back with rejects."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quoted as in RFC 4180. A null is an empty field, an empty text an empty field in quotes.
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "lineSep": "\n"}
ROWS_PER_FILE = 100_000
"""A record may span lines, so a file is read by one task."""


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    (df.write.mode("overwrite").options(**CSV_OPTIONS).option("nullValue", "").option("emptyValue", '""').option("maxRecordsPerFile", rows_per_file).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, target: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the files, and the records (column `record`) whose fields don't fit the schema in number or type.

    Both are stored under `target`, so the files are parsed once. Spark reads as null what equals its null value, so
    that is a mark which occurs in no file; it stands for empty fields without quotes only.
    """
    mark = uuid.uuid4().hex
    wide = T.StructType([*schema.fields, T.StructField("record", T.StringType())])
    rows = (spark.read.schema(wide).options(**CSV_OPTIONS).option("nullValue", mark).option("emptyValue", "").option("multiLine", "true")
            .option("maxCharsPerColumn", -1).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "record").csv(path))
    rows.write.mode("overwrite").parquet(target)
    stored = spark.read.schema(wide).parquet(target)
    return stored.where("record IS NULL").drop("record"), stored.where("record IS NOT NULL").select("record")

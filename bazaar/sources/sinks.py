"""Writers for published tables: partitioned overwrite, versioned publish, JSON lines.

Every writer is idempotent for the same input. Partitioned tables use dynamic
partition overwrite, so a load replaces only the partitions present in it.
Versioned tables are written to a new folder and published by writing a small
pointer file last, so a reader never sees a partial copy.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_partitioned(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a partitioned table back with the producer's schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a side table and return it read back from storage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file and put it in place of an older one in a single step, so that
    a reader, or a run after a crash, finds either the old or the new text."""
    fs, hpath, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    hadoop = jvm.org.apache.hadoop.fs
    option = getattr(hadoop, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(option, 1)
    overwrite[0] = option.OVERWRITE
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(tmp), fs.makeQualified(hpath), overwrite)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def publish_version(df: DataFrame, target: str, meta: dict | None = None) -> str:
    """Write ``df`` as the next version under ``target`` and make it current.

    The data goes to ``target/v=N``; only after that write succeeds is
    ``target/_CURRENT`` replaced, so a failed run leaves the previous version
    readable and current.
    """
    spark = df.sparkSession
    state = read_current(spark, target)
    version = (state["version"] + 1) if state else 1
    path = f"{target}/v={version}"
    df.write.mode("overwrite").parquet(path)
    write_text_file(spark, f"{target}/_CURRENT",
                    json.dumps({"version": version, "path": path, **(meta or {})}))
    return path


def read_current(spark: SparkSession, target: str) -> dict | None:
    text = read_text_file(spark, f"{target}/_CURRENT")
    return json.loads(text) if text else None

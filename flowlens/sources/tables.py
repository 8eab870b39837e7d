"""Loading the named Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: How much of a stored table a streaming job reads in one micro-batch.
BATCH_BYTES = 256 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections applied later reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int = 1,
                 bytes_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a file stream, with the schema of the table.

    Each micro-batch takes ``files_per_trigger`` files or, if given, files of ``bytes_per_trigger`` in
    all, so that the number of batches follows the data and not how many files hold it.
    """
    base = folder.rstrip("/")
    path = f"{base}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else \
        reader.option("maxFilesPerTrigger", files_per_trigger)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A table stored as a single file: stream its folder, admitting only that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)

"""Growing datasets read run by run: each run returns the rows of files that landed since the last one.

A stream's checkpoint remembers the files that were read. Rows go to a folder
of the run, a part per batch, and the run counts as finished only after its
last batch. A run that stops halfway is therefore continued by the next call:
finished batches stay, the broken one is written again, and all are returned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quay.operators.datasets import key_partition_value
from quay.sources.catalog_state import last_run
from quay.sources.delimited import csv_records, field
from quay.sources.lake import TIMESTAMP_NTZ_FORMAT
from quay.streaming.common import read_batches, run_to_end, write_batch

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
#: Files count as new however old they are; by default a stream skips those a week older than the newest.
ANY_AGE = "36500d"


def _csv_rows(files: DataFrame, path: str, schema: T.StructType, partition_keys: list[str]) -> DataFrame:
    """Records of whole CSV files, columns matched by header name; values that do not fit their type are null."""
    below = F.substring_index("path", path.rstrip("/").rpartition("/")[2] + "/", -1)
    records = csv_records(files.select(F.lit(None).cast("string").alias("bucket"), F.concat(F.lit("source/domain/"), below).alias("key"),
                                       F.col("modificationTime").alias("modified_at"), "content"))
    return records.select(*[(key_partition_value(f.name) if f.name in partition_keys else field(f.name)).try_cast(f.dataType).alias(f.name)
                            for f in schema])


def read_new_files(spark: SparkSession, path: str, file_format: str, columns: str, state: str,
                   partition_keys: tuple[str, ...] = (), bytes_per_batch: int | None = None) -> DataFrame:
    """Rows of the CSV, JSON, ORC or Parquet files below ``path`` that no earlier run has returned, with the ``run``'s number.

    ``columns`` is the dataset's schema; columns that a file lacks are null.
    ``state`` is a folder of this reader's own, which remembers what was read.
    ``bytes_per_batch`` bounds how much is read at a time, never what a run returns.
    """
    schema = T.StructType.fromDDL(", ".join([columns, *(f"`{key}` string" for key in partition_keys)]))
    is_csv = file_format == "csv"
    reader = spark.readStream.option("maxFileAge", ANY_AGE).option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    keys = "".join(f", `{key}` string" for key in partition_keys)
    files = reader.format("binaryFile" if is_csv else file_format).schema(FILE_SCHEMA + keys if is_csv else schema).load(path)

    run = last_run(spark, state, "finished") + 1
    rows = f"{state}/rows/run={run}"

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(_csv_rows(batch, path, schema, list(partition_keys)) if is_csv else batch, rows, batch_id)

    run_to_end(files.writeStream.foreachBatch(keep).option("checkpointLocation", f"{state}/_checkpoint").trigger(availableNow=True).start())
    spark.range(1).coalesce(1).write.mode("append").parquet(f"{state}/finished/run={run}")
    return read_batches(spark, rows, schema).withColumn("run", F.lit(run))

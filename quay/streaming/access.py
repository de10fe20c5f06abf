"""Keep grants current while access-control files arrive.

``decisions`` holds, per batch, the last statement on every tuple so far, so
readers see a grant or revoke from the next batch on. Statements count in the
order they were written, however late their file arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quay.operators import grants as G
from quay.operators.settings import resolve_bucket_settings
from quay.streaming.common import read_batches, write_batch

WRITTEN = ["bucket", "key", "modified_at"]
VERSIONS = "bucket string, key string, modified_at timestamp, body string, batch_id bigint"
DECISIONS = ", ".join(f"{c} string" for c in G.TUPLE) + (
    ", verb string, modified_at timestamp, bucket string, key string, version int, line_no int, batch_id bigint")


def start_access_changes(control_files_stream: DataFrame, settings_inputs: tuple, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Fold arriving access files into ``out_dir/decisions``; rejected lines go to ``out_dir/rejected``.

    Two versions of a file written at the same second are ordered by their
    text. So a batch parses its own versions and earlier ones of the same file
    and second again, and replaces what those had decided.
    """
    spark = control_files_stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        new = G.access_files(batch).select(*WRITTEN, "body").distinct()
        write_batch(new, f"{out_dir}/versions", batch_id)
        versions = read_batches(spark, f"{out_dir}/versions", VERSIONS).filter(F.col("batch_id") <= batch_id)
        touched = versions.filter(F.col("batch_id") == batch_id).select(*WRITTEN).distinct()
        log = G.grant_log(versions.join(touched, WRITTEN, "left_semi").drop("batch_id")).persist()
        write_batch(log.filter(F.col("error").isNotNull()).select(*G.STATEMENT_COLUMNS), f"{out_dir}/rejected", batch_id)
        settings = resolve_bucket_settings(log.select("bucket"), *settings_inputs)
        before = decisions(spark, out_dir, batch_id - 1).join(touched, WRITTEN, "left_anti")
        statements = G.statement_tuples(log, settings).unionByName(before)
        last = statements.groupBy(*G.TUPLE).agg(
            F.max_by(F.struct("verb", *G.WRITE_ORDER), F.struct(*G.WRITE_ORDER)).alias("last"))
        write_batch(last.select(*G.TUPLE, "last.*"), f"{out_dir}/decisions", batch_id)
        log.unpersist()

    writer = control_files_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def decisions(spark, out_dir: str, batch_id: int | None = None) -> DataFrame:
    """The last statement on every tuple after ``batch_id``, or after the latest batch."""
    log = read_batches(spark, f"{out_dir}/decisions", DECISIONS)
    if batch_id is None:
        batch_id = log.agg(F.max("batch_id")).first()[0]
    return log.filter(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")

"""Route notifications continuously: decode, deduplicate, classify and resolve settings.

The queue delivers at least once, so one message can arrive many times. Each
msg_id is kept once. All ids seen stay in the state store: files may arrive in
any order, and a watermark would drop the messages of an older file that comes
second. Routed records go to one table
and undecodable ones to an outcomes table, both written idempotently per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quay.operators.routing import route_records
from quay.sources.notifications import decode_records
from quay.streaming.common import write_batch


def deduplicated_messages(notices_stream: DataFrame) -> DataFrame:
    """Each msg_id once, however often the queue delivers it."""
    return notices_stream.dropDuplicates(["msg_id"])


def start_routing(spark: SparkSession, notices_stream: DataFrame, tenants: DataFrame,
                  naming_defaults: DataFrame, tenant_configs: DataFrame, out_dir: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the routing stream; routed rows go to ``out_dir/routed``, failures to ``out_dir/outcomes``."""
    messages = deduplicated_messages(notices_stream)

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch.select("msg_id", "body"))
        routed = route_records(decoded, tenants, naming_defaults, tenant_configs).persist()
        write_batch(routed.filter(F.col("error").isNull()), f"{out_dir}/routed", batch_id)
        write_batch(routed.filter(F.col("error").isNotNull()), f"{out_dir}/outcomes", batch_id)
        routed.unpersist()

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

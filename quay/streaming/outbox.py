"""Hand messages of a streaming job to a queue or topic, each under one lasting id.

A batch is first written to an outbox, where every message gets its id, and is
sent from there by the tasks; receipts then close it. A batch replayed after a
stop is not computed again: it is sent under the ids of the first attempt, or
not at all if it was closed. So a queue that drops repeated ids, or a store that
writes by id, holds each message once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Takes (id, message) pairs; returns once the queue holds them and raises if it does not.
Send = Callable[[list[tuple[str, str]]], None]
#: Most messages handed over in one call.
SEND_ROWS = 500


def deliver(messages: DataFrame, out_dir: str, batch_id: int, send: Send | None = None) -> None:
    """Write a batch with a ``message`` column to ``out_dir/messages`` once, then send it once.

    ``send`` is called in the tasks. Without it, the outbox itself is the topic
    that subscribers read.
    """
    spark = messages.sparkSession
    outbox, written, sent = (f"{out_dir}/{part}/batch_id={batch_id}" for part in ("messages", "written", "sent"))
    if not _exists(spark, written):
        message_id = F.concat(F.lit(f"{batch_id}-"), F.monotonically_increasing_id().cast("string"))
        messages.withColumn("message_id", message_id).write.mode("overwrite").parquet(outbox)
        spark.range(1).write.mode("overwrite").parquet(written)
    if send is not None and not _exists(spark, sent):
        def send_rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                pairs = list(zip(part["message_id"], part["message"]))
                for at in range(0, len(pairs), SEND_ROWS):
                    send(pairs[at:at + SEND_ROWS])
                yield pd.DataFrame({"messages": [len(pairs)]})
        receipts = spark.read.parquet(outbox).select("message_id", "message").mapInPandas(send_rows, "messages bigint")
        receipts.write.mode("overwrite").parquet(sent)


def _exists(spark: SparkSession, table: str) -> bool:
    """Whether a table was written here to its end; a write that was stopped leaves no readable file."""
    try:
        spark.read.parquet(table)
    except AnalysisException:
        return False
    return True

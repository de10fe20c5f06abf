"""Route decoded object records: classification plus the bucket's tenant settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quay.operators.classify import classify_objects
from quay.operators.settings import resolve_bucket_settings

ROUTED_COLUMNS = ["msg_id", "record_no", "bucket", "key", "region", "action", "converter", "tenant",
                  "account_id", "database", "table_name", "partition_keys", "partition_values", "error"]

_NULL_ON_ERROR = ["action", "converter", "tenant", "account_id", "database", "table_name",
                  "partition_keys", "partition_values"]


def route_records(decoded: DataFrame, tenants: DataFrame, naming_defaults: DataFrame,
                  tenant_configs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Classify each decoded record's key and attach its bucket's settings.

    The settings side has one row per bucket and is broadcast: records stay in
    the partitions they are in, so a bucket holding a large share of them does
    not concentrate in one task. Streams have no adaptive execution that would
    see how small that side is.
    """
    keep = keep or []
    settings = resolve_bucket_settings(decoded.select("bucket").filter(F.col("bucket").isNotNull()),
                                       tenants, naming_defaults, tenant_configs)
    settings = settings.select("bucket", "tenant", "account_id", "database")
    routed = classify_objects(decoded).join(F.broadcast(settings), "bucket", "left")
    ok = F.col("error").isNull()
    return routed.select(
        *[F.when(ok, F.col(c)).alias(c) if c in _NULL_ON_ERROR else F.col(c) for c in ROUTED_COLUMNS],
        *keep)

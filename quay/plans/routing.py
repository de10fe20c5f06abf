"""Jobs that classify listed objects, resolve tenants and decode and route notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.operators.classify import CLASSIFIED_COLUMNS, classify_objects
from quay.operators.routing import ROUTED_COLUMNS
from quay.operators.settings import account_id_mismatches as _account_id_mismatches
from quay.operators.settings import settings_for_listing
from quay.session import fresh_dir
from quay.sources.landing import distinct_objects, read_table
from quay.sources.notifications import decode_notifications as _decode
from quay.streaming.common import read_batches, run_to_end, stream_table
from quay.streaming.routing import start_routing
from quay.operators.routing import route_records
from quay.operators.settings import resolve_bucket_settings as resolve
from quay.sources.notifications import decode_records


def settings_tables(spark: SparkSession, root: str):
    """The tenant lookup, naming defaults and per-bucket settings tables."""
    return tuple(read_table(spark, root, n) for n in ("tenants", "naming_defaults", "tenant_configs"))


def bucket_settings(spark: SparkSession, root: str) -> DataFrame:
    """Settings of every bucket in the listing or the settings files."""
    return settings_for_listing(read_table(spark, root, "landed_objects"), *settings_tables(spark, root))


def control_settings(spark: SparkSession, root: str) -> DataFrame:
    """Settings of every bucket holding control files."""
    return resolve(read_table(spark, root, "control_files").select("bucket"), *settings_tables(spark, root))


def classified_objects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listed objects with their classification."""
    return classify_objects(distinct_objects(read_table(spark, root, "landed_objects")))


def classify_landed_objects(spark: SparkSession, root: str) -> DataFrame:
    """Parse and classify every distinct listed object key."""
    return classified_objects(spark, root).select("bucket", "key", *CLASSIFIED_COLUMNS)


def resolve_bucket_settings(spark: SparkSession, root: str) -> DataFrame:
    """Tenant, account, database and replication target for every known bucket."""
    return bucket_settings(spark, root)


def account_id_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Buckets whose settings name another account id than the tenant lookup."""
    tenants, _, configs = settings_tables(spark, root)
    return _account_id_mismatches(tenants, configs)


def decode_notifications(spark: SparkSession, root: str) -> DataFrame:
    """One row per object record of every distinct queue message."""
    return _decode(read_table(spark, root, "notices"))


def deduplicate_notifications(spark: SparkSession, root: str) -> DataFrame:
    """One row per notified object: how often and when it was announced."""
    d = _decode(read_table(spark, root, "notices")).filter(F.col("error").isNull())
    first_key = F.struct(F.col("event_time").isNull(), "event_time", "msg_id", "record_no")
    return d.groupBy("bucket", "key").agg(
        F.count(F.lit(1)).alias("notices"),
        F.min("event_time").alias("first_event_at"),
        F.max("event_time").alias("last_event_at"),
        F.min_by("msg_id", first_key).alias("first_msg_id"))


def route_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Stream the queue through decoding, deduplication and routing; return the routed table.

    The stream runs to the end of the available input (``availableNow``);
    routed rows and failed rows are read back from their sink tables.
    """
    out = fresh_dir(spark, "route_notifications")
    q = start_routing(spark, stream_table(spark, root, "notices"), *settings_tables(spark, root),
                      out_dir=out, checkpoint=f"{out}/_checkpoint")
    run_to_end(q)
    schema = _routed_schema(spark, root)
    return read_batches(spark, f"{out}/routed", schema).unionByName(
        read_batches(spark, f"{out}/outcomes", schema))


def _routed_schema(spark: SparkSession, root: str):
    messages = read_table(spark, root, "notices").select("msg_id", "body")
    return route_records(decode_records(messages), *settings_tables(spark, root)).select(*ROUTED_COLUMNS).schema

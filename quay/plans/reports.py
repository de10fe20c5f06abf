"""Reporting jobs over the listing, the queue and the handler log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.operators import listing as L
from quay.operators import operations as O
from quay.operators.classify import classify_objects
from quay.operators.failure_model import fit_and_evaluate, score_objects, training_rows
from quay.operators.quality import profile_columns
from quay.plans.routing import bucket_settings, classified_objects
from quay.session import fresh_dir
from quay.operators.overwrites import overwrite_history, sightings
from quay.sources.landing import read_table
from quay.sources.notifications import decode_notifications, decoded_with_delivery


def tenant_storage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per bucket: objects, bytes, datasets and files by routing action."""
    return L.tenant_storage_summary(classified_objects(spark, root), bucket_settings(spark, root))


def top_datasets_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's ten largest datasets by bytes."""
    return L.top_datasets_by_volume(classified_objects(spark, root), bucket_settings(spark, root))


def partition_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    """How late files land after the date their partition directories name."""
    return L.partition_lateness_report(classified_objects(spark, root))


def hourly_landing_volume(spark: SparkSession, root: str) -> DataFrame:
    """Objects and bytes landed per tenant and hour."""
    return L.hourly_landing_volume(classified_objects(spark, root), bucket_settings(spark, root))


def file_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate size percentiles per file extension."""
    return L.file_size_quantiles(classified_objects(spark, root))


def key_naming_violations(spark: SparkSession, root: str) -> DataFrame:
    """Keys that break the lake's naming conventions."""
    return L.key_naming_violations(classified_objects(spark, root))


def mixed_format_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Datasets whose files mix extensions."""
    return L.mixed_format_datasets(classified_objects(spark, root))


def small_files_report(spark: SparkSession, root: str) -> DataFrame:
    """Directories crowded with small data files."""
    return L.small_files_report(classified_objects(spark, root))


def conversion_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Files waiting for conversion (no archived original listed)."""
    return L.conversion_backlog(classified_objects(spark, root))


def dataset_freshness(spark: SparkSession, root: str) -> DataFrame:
    """File count, first and last landing, active days and usual gap per dataset."""
    return L.dataset_freshness(classified_objects(spark, root))


def upload_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Upload sessions per dataset, split at quiet gaps of more than 30 minutes."""
    return L.upload_bursts(classified_objects(spark, root))


def detect_landing_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Tenant days with unusually many or few landed objects."""
    return L.detect_landing_anomalies(classified_objects(spark, root), bucket_settings(spark, root))


def table_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Catalog tables fed by more than one landed dataset."""
    return L.table_name_collisions(classified_objects(spark, root), bucket_settings(spark, root))


def redelivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily queue delivery health."""
    return O.redelivery_summary(read_table(spark, root, "notices"))


def poison_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered ten or more times, also written to a dead-letter table."""
    out = fresh_dir(spark, "poison_messages")
    O.poison_messages(read_table(spark, root, "notices")).write.parquet(out)
    return spark.read.parquet(out)


def failure_rate_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Daily handler failure rate per stage."""
    return O.failure_rate_by_stage(read_table(spark, root, "handler_runs"))


def handler_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate handler run time percentiles per stage."""
    return O.handler_duration_quantiles(read_table(spark, root, "handler_runs"))


def dead_letter_report(spark: SparkSession, root: str) -> DataFrame:
    """Objects whose handler keeps failing, also written to a dead-letter table."""
    out = fresh_dir(spark, "dead_letters")
    O.dead_letters(read_table(spark, root, "handler_runs")).write.parquet(out)
    return spark.read.parquet(out)


def notification_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay from event time to first delivery, per day."""
    return O.notification_delay_quantiles(decoded_with_delivery(read_table(spark, root, "notices")))


def notification_listing_gap(spark: SparkSession, root: str) -> DataFrame:
    """Objects listed but never announced, and announced but never listed."""
    objects = read_table(spark, root, "landed_objects").select("bucket", "key", "modified_at")
    return O.notification_listing_gap(decode_notifications(read_table(spark, root, "notices")), objects)


def approx_distinct_objects_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Records and estimated distinct objects announced per tenant."""
    d = decode_notifications(read_table(spark, root, "notices")).filter(F.col("error").isNull())
    settings = bucket_settings(spark, root).select("bucket", "tenant")
    return d.join(settings, "bucket", "left").groupBy("tenant").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(F.struct("bucket", "key"), 0.01).alias("approx_objects"))


def approx_top_datasets(spark: SparkSession, root: str, top: int = 20, tracked: int = 10_000) -> DataFrame:
    """The datasets receiving the most notifications, estimated in one pass that tracks ``tracked`` datasets at most.

    Counts are exact up to that many datasets; beyond it, they are off by less
    than a thousandth of all records.
    """
    d = classify_objects(decode_notifications(read_table(spark, root, "notices")).filter(F.col("error").isNull()))
    named = d.filter(F.col("action").isin("catalog", "convert")).select(
        F.to_json(F.struct("bucket", "source", "domain")).alias("dataset"))
    found = named.agg(F.expr(f"approx_top_k(dataset, {top}, {tracked})").alias("top")).select(F.posexplode("top").alias("pos", "t"))
    dataset = F.from_json("t.item", "bucket string, source string, domain string")
    return found.select((F.col("pos") + 1).alias("rank"), dataset.alias("d"), F.col("t.count").alias("approx_records")).select(
        "rank", "d.*", "approx_records")


def approx_profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, extremes and approximate distinct count of every listing column, in one pass."""
    return profile_columns(read_table(spark, root, "landed_objects"), exact=False)


def predict_handler_failure(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability per listed object and stage, from a model fitted on past handler runs.

    The held-out area under the ROC curve is attached to every row as ``holdout_auc``.
    """
    objects = read_table(spark, root, "landed_objects")
    model, auc = fit_and_evaluate(training_rows(read_table(spark, root, "handler_runs"), objects))
    return score_objects(model, objects).withColumn("holdout_auc", F.lit(auc))


def notification_listing_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Listed and announced objects whose announced etag or size differs from the listing."""
    objects = read_table(spark, root, "landed_objects").select("bucket", "key", "etag", "size")
    return O.notification_listing_mismatches(decode_notifications(read_table(spark, root, "notices")), objects)


def retry_outcomes_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Per stage: first-try successes, recoveries after retries, objects that never succeeded."""
    return O.retry_outcomes_by_stage(read_table(spark, root, "handler_runs"))


def dataset_partition_layout(spark: SparkSession, root: str) -> DataFrame:
    """Partition key sequences that each dataset's files use, to find layouts that drifted."""
    return L.partition_layouts(classified_objects(spark, root))


def listing_overwrite_history(spark: SparkSession, root: str) -> DataFrame:
    """Successive contents of every object that was overwritten in place."""
    notices = [read_table(spark, root, name) for name in ("notices", "version_notices")]
    return overwrite_history(sightings(read_table(spark, root, "landed_objects"), notices))

"""The ingestion stream: every announced object is routed and handled in the same micro-batch.

Per batch of new queue messages (each msg_id once):

* decode and route every record (action, converter, tenant, database, table);
* convert the workbooks and XML documents routed to conversion; each converted
  output is itself an arrival, routed like any landed file;
* register tables and partitions of catalogable arrivals not yet registered;
* add access-control files that arrived to the statement log and write the grants
  then in force to ``grants`` (the last batch holds the current ones);
* apply cleanup files to the catalog as it stands by then: a purged table stays
  away until a file lands after the purge (see ``ingested_catalog``);
* write every arrival, with its origin, to the ``arrivals`` table.

All outputs are written per batch id, so a replayed batch replaces its own
output and a restart from the checkpoint produces each row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quay.functions import keys as K
from quay.operators import grants as G
from quay.operators.catalog import purge_outcomes
from quay.operators.classify import classify_objects
from quay.operators.convert import convert_files
from quay.operators.routing import route_records
from quay.operators.settings import attach_settings, resolve_bucket_settings
from quay.sources.notifications import decode_records
from quay.streaming.common import read_batches, write_batch
from quay.streaming.routing import deduplicated_messages

ARRIVAL_COLUMNS = ["bucket", "key", "action", "converter", "tenant", "account_id", "database", "table_name",
                   "partition_keys", "partition_values", "error", "origin", "landed_at"]
PARTITION = "database string, table_name string, partition_values array<string>"
TABLE = ["database", "table_name"]
LANDING = "database string, table_name string, landed_at timestamp, location string, input_format string, partition_keys string"
PURGE = "database string, table_name string, modified_at timestamp, outcome string"


def start_ingest(spark: SparkSession, notices_stream: DataFrame, tables: dict[str, DataFrame],
                 out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream over ``notices_stream``; outputs go below ``out_dir``."""
    settings_inputs = (tables["tenants"], tables["naming_defaults"], tables["tenant_configs"])

    def process(batch: DataFrame, batch_id: int) -> None:
        routed = route_records(decode_records(batch.select("msg_id", "body")), *settings_inputs, keep=["event_time"])
        routed = routed.withColumnRenamed("event_time", "landed_at").withColumn("origin", F.lit("notification")).persist()
        arrivals = routed.filter(F.col("error").isNull())
        to_convert = arrivals.filter(F.col("action") == "convert").groupBy("bucket", "key").agg(
            F.max("landed_at").alias("landed_at"))
        bodies = tables["file_bodies"].join(to_convert, ["bucket", "key"], "left_semi")
        converted = []
        for converter in ("excel", "xml"):
            outcomes = convert_files(bodies, f"{out_dir}/lake", converter)
            write_batch(outcomes, f"{out_dir}/conversions/{converter}", batch_id)
            converted.append(
                _read(spark, f"{out_dir}/conversions/{converter}/batch_id={batch_id}")
                .filter(F.col("status") == "converted").join(to_convert, ["bucket", "key"])
                .select("bucket", F.col("output_key").alias("key"), "landed_at"))
        outputs = converted[0].unionByName(converted[1])
        reentered = _route_keys(outputs, settings_inputs).withColumn("origin", F.lit("converted"))
        all_arrivals = routed.select(*ARRIVAL_COLUMNS).unionByName(reentered.select(*ARRIVAL_COLUMNS))
        write_batch(all_arrivals, f"{out_dir}/arrivals", batch_id)

        landed = _read(spark, f"{out_dir}/arrivals/batch_id={batch_id}").filter(
            (F.col("action") == "catalog") & F.col("database").isNotNull())
        write_batch(_landings(landed), f"{out_dir}/table_landings", batch_id)
        parts = landed.select("database", "table_name", "partition_values").dropDuplicates()
        known = tables["catalog_partitions"].select(
            "database", "table_name", F.from_json("partition_values", "array<string>").alias("partition_values"))
        earlier = read_batches(spark, f"{out_dir}/registered_partitions", f"{PARTITION}, batch_id bigint")
        known = known.unionByName(earlier.filter(F.col("batch_id") < batch_id).drop("batch_id"))
        write_batch(parts.join(known, ["database", "table_name", "partition_values"], "left_anti"),
                    f"{out_dir}/registered_partitions", batch_id)

        controls = tables["control_files"].join(
            arrivals.filter(F.col("action").isin("access", "purge")).select("bucket", "key").distinct(),
            ["bucket", "key"])
        settings = resolve_bucket_settings(controls.select("bucket"), *settings_inputs)
        log = G.grant_log(controls).select(*G.STATEMENT_COLUMNS, "version")
        write_batch(log, f"{out_dir}/grant_log", batch_id)
        so_far = spark.read.schema(log.schema).parquet(f"{out_dir}/grant_log")
        buckets = resolve_bucket_settings(so_far.select("bucket"), *settings_inputs)
        write_batch(G.effective_grants(G.statement_tuples(so_far, buckets)), f"{out_dir}/grants", batch_id)
        standing, _ = ingested_catalog(spark, out_dir, tables["catalog_tables"], tables["catalog_partitions"], batch_id)
        write_batch(purge_outcomes(controls, standing, settings), f"{out_dir}/purges", batch_id)
        routed.unpersist()

    writer = (deduplicated_messages(notices_stream).writeStream.foreachBatch(process)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _landings(landed: DataFrame) -> DataFrame:
    """Per table, when files last landed, and the storage settings that its first file gives."""
    first = F.struct("landed_at", "bucket", "key")
    dataset = F.concat(F.lit("s3://"), "bucket", F.lit("/"), K.source_of("key"), F.lit("/"), K.domain_of("key"), F.lit("/"))
    return landed.groupBy(*TABLE).agg(
        F.max("landed_at").alias("landed_at"), F.min_by(dataset, first).alias("location"),
        F.min_by(K.extension_of(K.file_name_of("key")), first).alias("input_format"), F.min_by(F.to_json("partition_keys"), first).alias("partition_keys"))


def ingested_catalog(spark: SparkSession, out_dir: str, catalog_tables: DataFrame, catalog_partitions: DataFrame,
                     purges_before: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Tables and partitions after everything the stream has read from ``out_dir``'s queue.

    A table is registered if it was at the start or files of it landed, unless a
    cleanup file written since its last landing names it. This depends on times
    alone, not on the order in which messages arrive. A table that comes back
    has all its partitions, as purges keep files. ``purges_before`` leaves out
    purges of that batch and later ones.
    """
    landings = read_batches(spark, f"{out_dir}/table_landings", f"{LANDING}, batch_id bigint")
    landed = landings.groupBy(*TABLE).agg(
        F.max("landed_at").alias("landed_at"),
        *(F.min_by(c, "batch_id").alias(f"new_{c}") for c in ("location", "input_format", "partition_keys")))
    purges = read_batches(spark, f"{out_dir}/purges", f"{PURGE}, batch_id bigint").filter(F.col("outcome") != "error")
    if purges_before is not None:
        purges = purges.filter(F.col("batch_id") < purges_before)
    purged = purges.groupBy(*TABLE).agg(F.max("modified_at").alias("purged_at"))
    stands = F.col("purged_at").isNull() | F.coalesce(F.col("landed_at") >= F.col("purged_at"), F.lit(False))
    tables = (catalog_tables.dropDuplicates(TABLE).join(landed, TABLE, "full_outer").join(purged, TABLE, "left").filter(stands)
              .select(*TABLE, *(F.coalesce(c, f"new_{c}").alias(c) for c in ("location", "input_format", "partition_keys")),
                      F.coalesce("columns", F.lit("[]")).alias("columns"), F.coalesce("registered_at", "landed_at").alias("registered_at")))
    added = read_batches(spark, f"{out_dir}/registered_partitions", PARTITION).filter(F.size("partition_values") > 0)
    partitions = catalog_partitions.unionByName(
        added.withColumn("partition_values", F.to_json("partition_values")), allowMissingColumns=True)
    return tables, partitions.join(tables.select(*TABLE), TABLE, "left_semi")


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _route_keys(objects: DataFrame, settings_inputs) -> DataFrame:
    """Route (bucket, key) rows that did not come from a notification."""
    routed = attach_settings(classify_objects(objects), *settings_inputs)
    return routed.withColumn("error", F.lit(None).cast("string"))

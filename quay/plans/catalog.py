"""Catalog jobs: register datasets and partitions from the listing, and purge datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.operators import catalog as C
from quay.operators.compact import record_cells
from quay.operators.convert import converted_arrivals
from quay.operators.datasets import csv_files
from quay.operators.lineage import lineage_groups
from quay.operators.listing import landing_summary
from quay.operators.named_tables import RECORD_SCHEMA, forget_tables, landed_records, name_tables, quoted_name
from quay.operators.publish import publish_table, table_name_for
from quay.operators.registry import TABLE, landed_tables, table_files, unseen_partitions, with_registered
from quay.operators.sales import SALES_KEY, daily_sales, latest_orders
from quay.operators.settings import resolve_bucket_settings
from quay.plans.datasets import ORDERS
from quay.plans.routing import bucket_settings, classified_objects, control_settings, settings_tables
from quay.session import fresh_dir
from quay.sources.catalog_state import last_run, load_state, save_state
from quay.sources.landing import distinct_objects, read_table


def catalog_landed_files(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Compare the full listing with the catalog, write the next catalog state, return the changes.

    New tables and partitions are registered with their locations; partitions
    and tables whose files are gone are dropped. With a ``state`` folder, the
    run starts from the catalog that the last run left there.
    """
    objects = classified_objects(spark, root).persist()
    settings = bucket_settings(spark, root).persist()
    state = state or fresh_dir(spark, "catalog")
    tables, partitions = _catalog(spark, root, state)
    changes = _apply_listing(objects, settings, tables, partitions, state)
    objects.unpersist()
    settings.unpersist()
    return changes


def _apply_listing(objects: DataFrame, settings: DataFrame, tables: DataFrame, partitions: DataFrame, state: str) -> DataFrame:
    """Write the catalog that holds exactly what the objects feed; return the changes."""
    spark = objects.sparkSession
    changes_dir = fresh_dir(spark, "catalog_changes")
    C.catalog_changes(objects, settings, tables, partitions).write.parquet(changes_dir)
    changes = spark.read.parquet(changes_dir)
    new_tables, new_partitions = C.next_catalog(changes, objects, settings, tables, partitions, F.current_timestamp())
    save_state(new_tables, state, "tables")
    save_state(new_partitions, state, "partitions")
    return changes


def replay_catalog(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Bring the catalog up to date from the listing and the cleanup files together.

    Purged tables stay away, with their partitions, until new files land. With a
    ``state`` folder, later catalog jobs start from the catalog written here.
    """
    objects, settings = classified_objects(spark, root).persist(), bucket_settings(spark, root).persist()
    state = state or fresh_dir(spark, "catalog")
    tables, partitions = _catalog(spark, root, state)
    purges = C.purge_outcomes(read_table(spark, root, "control_files"), tables, control_settings(spark, root))
    out = fresh_dir(spark, "replayed_tables")
    C.replayed_tables(objects, settings, tables, purges).write.parquet(out)
    replayed = spark.read.parquet(out)
    registered = replayed.filter("registered").select("database", "table_name").join(settings.select("bucket", "database"), "database")
    _apply_listing(objects.join(registered.drop("database"), ["bucket", "table_name"], "left_semi"), settings, tables, partitions, state)
    objects.unpersist()
    settings.unpersist()
    return replayed


def discover_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Every landed dataset and what the catalog needs for it: a new table, only its unseen partitions, or nothing."""
    return C.discover_datasets(classified_objects(spark, root), bucket_settings(spark, root),
                               read_table(spark, root, "catalog_tables"), read_table(spark, root, "catalog_partitions"))


def _catalog(spark: SparkSession, root: str, state: str) -> tuple[DataFrame, DataFrame]:
    """Tables and partitions as the last run left them in ``state``, or as ``root`` holds them."""
    return (load_state(spark, state, "tables", read_table(spark, root, "catalog_tables")),
            load_state(spark, state, "partitions", read_table(spark, root, "catalog_partitions")))


def register_landed_tables(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Register every landed CSV or JSON-lines dataset as a table, and keep registered ones current.

    Afterwards ``spark.table("database.table")`` reads each by name. With a
    ``state`` folder, the run starts from the catalog that the last run left
    there, so one without new files changes nothing.
    """
    return _register(spark, root, read_table(spark, root, "file_bodies"), state or fresh_dir(spark, "catalog"))


def _register(spark: SparkSession, root: str, bodies: DataFrame, state: str) -> DataFrame:
    """Catalog entries of the tables that files feed, after they were created or altered under their names."""
    before, _ = _catalog(spark, root, state)
    out = fresh_dir(spark, "landed_tables")
    settings = resolve_bucket_settings(bodies, *settings_tables(spark, root)).persist()
    landed_tables(bodies, settings, before).write.parquet(out)
    tables = spark.read.parquet(out)
    _add_records(bodies, table_files(bodies, settings, before), f"{state}/records")
    name_tables(spark, f"{state}/records", tables, f"{state}/databases")
    save_state(with_registered(tables, before, F.current_timestamp()), state, "tables")
    settings.unpersist()
    return tables


def _add_records(bodies: DataFrame, files: DataFrame, records: str) -> None:
    """Write the records of files that no earlier run has read, as a run of their own below ``records``."""
    spark, parent = bodies.sparkSession, records.rpartition("/")[0]
    run = last_run(spark, parent, "records")
    feeding = files.select("bucket", "key", *TABLE, F.col("extension").alias("input_format")).distinct()
    if run:
        read = spark.read.schema(RECORD_SCHEMA).parquet(records).select("bucket", F.col("source_key").alias("key")).distinct()
        feeding = feeding.join(read, ["bucket", "key"], "left_anti")
    feeding = feeding.persist()
    if not run or not feeding.isEmpty():
        landed_records(bodies, feeding).write.partitionBy(*TABLE).parquet(f"{records}/run={run + 1}")
    feeding.unpersist()


def register_converted_tables(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Convert landed workbooks and documents, take the outputs in as new files, and register their tables and partitions.

    Afterwards ``spark.table("database.table")`` reads each by name. With a
    ``state`` folder, the run starts from the catalog that the last run left there.
    """
    state, out = state or fresh_dir(spark, "catalog"), fresh_dir(spark, "converted")
    before, partitions = _catalog(spark, root, state)
    converted_arrivals(read_table(spark, root, "file_bodies"), f"{out}/lake", f"{out}/outcomes").write.parquet(f"{out}/arrivals")
    arrivals = spark.read.parquet(f"{out}/arrivals")
    settings = resolve_bucket_settings(arrivals, *settings_tables(spark, root))
    table_files(arrivals, settings, before).select("bucket", "key", *TABLE, "extension").write.parquet(f"{out}/feeding")
    tables = _register(spark, root, arrivals, state)
    _add_partitions(arrivals, load_state(spark, state, "tables", before), partitions, state)

    feeding = spark.read.parquet(f"{out}/feeding")
    records = record_cells(arrivals.join(feeding, ["bucket", "key"])).groupBy("bucket", "key").agg(F.count(F.lit(1)).alias("records"))
    counts = feeding.join(records, ["bucket", "key"], "left").groupBy(*TABLE).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("records"), F.lit(0)).alias("records"))
    return tables.join(counts, TABLE).select(*TABLE, "location", "input_format", "columns", "partition_keys", "created", "files", "records")


LANDED_SQL = """
SELECT s.year, s.month, s.status, count(*) AS orders, count(DISTINCT s.customer_id) AS customers, max(c.n) AS contacts
FROM {orders} s LEFT JOIN (SELECT year, month, count(email) AS n FROM {contacts} GROUP BY year, month) c
  ON c.year = s.year AND c.month = s.month
GROUP BY s.year, s.month, s.status
"""
#: The two tables of that text: the bucket whose database holds each, and its name there.
LANDED_SQL_TABLES = {"orders": ("ops-s3-west-raw", "sales_orders"), "contacts": ("fin-eu-s3-west-raw", "contacts")}
LANDED_SQL_RESULT = "year string, month string, status string, orders bigint, customers bigint, contacts bigint"


def query_landed_tables(spark: SparkSession, root: str, text: str | None = None, state: str | None = None) -> DataFrame:
    """Run SQL text over landed tables by their catalog names; by default, orders per month and status beside new contacts.

    The default text gives no rows when one of its tables has not landed.
    """
    tables = register_landed_tables(spark, root, state)
    if text is None:
        buckets = spark.createDataFrame([(bucket,) for bucket, _ in LANDED_SQL_TABLES.values()], "bucket string")
        database = {r["bucket"]: r["database"] for r in resolve_bucket_settings(buckets, *settings_tables(spark, root)).collect()}
        landed = {(r["database"], r["table_name"]) for r in tables.select(*TABLE).collect()}
        wanted = {name: (database[bucket], table) for name, (bucket, table) in LANDED_SQL_TABLES.items()}
        if not landed.issuperset(wanted.values()):
            return spark.createDataFrame([], LANDED_SQL_RESULT)
        text = LANDED_SQL.format(**{name: ".".join(map(quoted_name, table)) for name, table in wanted.items()})
    return spark.sql(text)


def add_table_partitions(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Register unseen partitions of catalogued tables with the table's own format and columns.

    With a ``state`` folder, the run starts from the catalog that the last run
    left there, so a second run adds nothing.
    """
    state = state or fresh_dir(spark, "catalog")
    return _add_partitions(read_table(spark, root, "landed_objects"), *_catalog(spark, root, state), state)


def _add_partitions(objects: DataFrame, tables: DataFrame, known: DataFrame, state: str) -> DataFrame:
    """Write the partition list with those that objects landed in; return the unseen ones."""
    spark = objects.sparkSession
    out = fresh_dir(spark, "added_partitions")
    unseen_partitions(objects, tables, known).write.parquet(out)
    found = spark.read.parquet(out)
    added = found.filter("registered").withColumns({"partition_values": F.to_json("partition_values"),
                                                    "registered_at": F.current_timestamp()})
    save_state(known.unionByName(added.drop("registered"), allowMissingColumns=True), state, "partitions")
    return found


def purge_datasets(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Apply every cleanup file: drop registrations and their partitions, keep files, return each line's outcome.

    With a ``state`` folder, the run starts from the catalog that the last run
    left there and applies only versions of cleanup files that no earlier run
    has applied, so a dataset that landed again after its purge stays.
    """
    named, state = state is not None, state or fresh_dir(spark, "catalog")
    tables, partitions = _catalog(spark, root, state)
    version = ["bucket", "key", "modified_at", "body_hash"]
    control = C.cleanup_files(read_table(spark, root, "control_files")).withColumn("body_hash", F.xxhash64("body"))
    if last_run(spark, state, "applied_cleanups"):
        control = control.join(spark.read.parquet(f"{state}/applied_cleanups").select(*version), version, "left_anti")
    out = fresh_dir(spark, "purge")
    C.purge_outcomes(control.drop("body_hash"), tables, control_settings(spark, root)).write.parquet(f"{out}/outcomes")
    control.select(*version).distinct().write.parquet(f"{out}/versions")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    dropped = outcomes.filter(F.col("outcome") == "dropped").select(*TABLE)
    save_state(tables.join(dropped, TABLE, "left_anti"), state, "tables")
    save_state(partitions.join(dropped, TABLE, "left_anti"), state, "partitions")
    if named:
        forget_tables(spark, dropped)
    save_state(spark.read.parquet(f"{out}/versions"), state, "applied_cleanups")
    return outcomes


def partition_registration_lag(spark: SparkSession, root: str) -> DataFrame:
    """How long landed files wait before their partition is registered, per table."""
    return C.registration_lag(classified_objects(spark, root), bucket_settings(spark, root),
                              read_table(spark, root, "catalog_partitions"))


def object_lineage_groups(spark: SparkSession, root: str) -> DataFrame:
    """Families of byte-identical copies and archived originals among listed objects."""
    return lineage_groups(distinct_objects(read_table(spark, root, "landed_objects")))


def publish_curated_table(spark: SparkSession, root: str, layer: str | None = None) -> DataFrame:
    """Publish the daily landing summary to the distribution layer, partitioned by landing date.

    With a ``layer`` folder, the table lives there under one name, and a run
    replaces only the dates in its result.
    """
    summary = landing_summary(classified_objects(spark, root)).select(
        "bucket", "source", "domain", "files", "bytes", "landing_date")
    published = _publish(summary, layer or fresh_dir(spark, "distribution"), "landing_summary", "landing_date")
    return published.select("landing_date", "bucket", "source", "domain", "files", "bytes")


def curate_daily_sales(spark: SparkSession, root: str, layer: str | None = None) -> DataFrame:
    """Publish daily sales from landed orders to the curation layer, partitioned by day.

    Only valid records count, each order once. With a ``layer`` folder, the
    table lives there under one name, and a run replaces only the days in its result.
    """
    files = csv_files(read_table(spark, root, "file_bodies")).filter(
        (F.col("source") == ORDERS[0]) & (F.col("domain") == ORDERS[1]))
    sales = daily_sales(latest_orders(files))
    published = _publish(sales, layer or fresh_dir(spark, "curation"), "daily_sales", "sales_date")
    return published.select(*SALES_KEY, "orders", "customers", "amount")


def _publish(df: DataFrame, layer: str, name: str, partition_key: str) -> DataFrame:
    path = f"{layer}/{name}"
    return publish_table(df, path, table_name_for(df.sparkSession, "lake", name, path), [partition_key])

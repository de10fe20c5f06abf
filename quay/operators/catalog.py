"""The lake catalog: datasets and partitions registered from the listing, and purges.

The catalog is kept as two tables, ``tables`` (database, table_name,
location, ...) and ``partitions`` (database, table_name, partition_values,
location, registered_at). A run computes the change set against the full
listing (added, kept, dropped), then writes the next catalog state; nothing is
updated in place, so a failed run leaves the previous state intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quay.functions import keys as K
from quay.functions.text import file_versions, numbered_lines

CHANGE_COLUMNS = ["database", "table_name", "level", "partition_values", "status", "new_table", "files"]
PURGE_COLUMNS = ["bucket", "key", "modified_at", "line_no", "line", "source", "dataset", "database",
                 "table_name", "outcome"]
PURGE_ORDER = ["modified_at", "bucket", "key", "version", "line_no"]


def partition_list(json_text) -> F.Column:
    """Registered partition values (JSON text) as an ordered string list."""
    return F.from_json(json_text, "array<string>")


def listed_entries(objects: DataFrame, settings: DataFrame) -> DataFrame:
    """Catalogable objects with their database, table and partition values."""
    db = settings.filter(F.col("database").isNotNull()).select("bucket", "database")
    return (objects.filter(F.col("action") == "catalog").join(db, "bucket")
            .select("database", "table_name", "partition_values", "bucket", "key", "source", "domain",
                    "modified_at", "extension", "partition_keys",
                    F.to_json("partition_values").alias("pv")))


def _status(listed, registered):
    return (F.when(listed & registered, F.lit("kept")).when(listed, F.lit("added"))
            .otherwise(F.lit("dropped")))


def catalog_changes(objects: DataFrame, settings: DataFrame, catalog_tables: DataFrame,
                    catalog_partitions: DataFrame) -> DataFrame:
    """Table and partition rows with status added, kept or dropped against the catalog.

    Partition values compare as exact ordered lists (their JSON text), so nulls
    inside compare equal.
    """
    entries = listed_entries(objects, settings)
    reg_tables = catalog_tables.select("database", "table_name").distinct().withColumn("_reg", F.lit(True))
    lt = entries.groupBy("database", "table_name").agg(F.count(F.lit(1)).alias("files"))
    t = (lt.withColumn("_listed", F.lit(True)).join(reg_tables, ["database", "table_name"], "full_outer")
         .select("database", "table_name", F.lit("table").alias("level"),
                 F.array().cast("array<string>").alias("partition_values"),
                 _status(F.col("_listed").isNotNull(), F.col("_reg").isNotNull()).alias("status"),
                 F.col("_reg").isNull().alias("new_table"),
                 F.coalesce("files", F.lit(0)).alias("files")))
    lp = (entries.filter(F.size("partition_values") > 0)
          .groupBy("database", "table_name", "pv").agg(
              F.first("partition_values").alias("lvalues"), F.count(F.lit(1)).alias("files"))
          .withColumn("_listed", F.lit(True)))
    rp = (catalog_partitions.select("database", "table_name", partition_list("partition_values").alias("rvalues"))
          .filter(F.size("rvalues") > 0).withColumn("pv", F.to_json("rvalues"))
          .dropDuplicates(["database", "table_name", "pv"]).withColumn("_regp", F.lit(True)))
    p = (lp.join(rp, ["database", "table_name", "pv"], "full_outer")
         .join(reg_tables, ["database", "table_name"], "left")
         .select("database", "table_name", F.lit("partition").alias("level"),
                 F.coalesce("lvalues", "rvalues").alias("partition_values"),
                 _status(F.col("_listed").isNotNull(), F.col("_regp").isNotNull()).alias("status"),
                 F.col("_reg").isNull().alias("new_table"),
                 F.coalesce("files", F.lit(0)).alias("files")))
    return t.unionByName(p).select(*CHANGE_COLUMNS)


def next_catalog(changes: DataFrame, objects: DataFrame, settings: DataFrame, catalog_tables: DataFrame,
                 catalog_partitions: DataFrame, run_time) -> tuple[DataFrame, DataFrame]:
    """Catalog state after applying the changes.

    Kept entries stay. New tables take location, format and partition keys from
    their files; their column list is empty until the files are read.
    """
    entries = listed_entries(objects, settings)
    locations = entries.groupBy("database", "table_name").agg(
        F.min(F.concat(F.lit("s3://"), "bucket", F.lit("/"), "source", F.lit("/"), "domain", F.lit("/")))
        .alias("location"),
        F.min_by(F.struct("extension", F.to_json("partition_keys").alias("keys")),
                 F.struct("modified_at", "bucket", "key")).alias("first"))
    keep_t = changes.filter((F.col("level") == "table") & (F.col("status") != "dropped"))
    tables = (keep_t.select("database", "table_name")
              .join(catalog_tables.dropDuplicates(["database", "table_name"]), ["database", "table_name"], "left")
              .join(locations.select("database", "table_name", F.col("location").alias("new_location"), "first"),
                    ["database", "table_name"], "left")
              .select("database", "table_name", F.coalesce("location", "new_location").alias("location"),
                      F.coalesce("input_format", "first.extension").alias("input_format"),
                      F.coalesce("partition_keys", "first.keys").alias("partition_keys"),
                      F.coalesce("columns", F.lit("[]")).alias("columns"),
                      F.coalesce("registered_at", run_time).alias("registered_at")))
    part_loc = entries.filter(F.size("partition_values") > 0).groupBy("database", "table_name", "pv").agg(
        F.min(F.concat(F.lit("s3://"), "bucket", F.lit("/"), K.directory_of("key"), F.lit("/"))).alias("new_location"))
    keep_p = (changes.filter((F.col("level") == "partition") & (F.col("status") != "dropped"))
              .withColumn("pv", F.to_json("partition_values")))
    reg_p = (catalog_partitions.withColumn("pv", F.to_json(partition_list("partition_values")))
             .dropDuplicates(["database", "table_name", "pv"]).drop("partition_values"))
    partitions = (keep_p.select("database", "table_name", "pv", "partition_values")
                  .join(reg_p, ["database", "table_name", "pv"], "left")
                  .join(part_loc, ["database", "table_name", "pv"], "left")
                  .select("database", "table_name", F.to_json("partition_values").alias("partition_values"),
                          F.coalesce("location", "new_location").alias("location"),
                          F.coalesce("registered_at", run_time).alias("registered_at")))
    return tables, partitions


def cleanup_files(control_files: DataFrame) -> DataFrame:
    """Cleanup files: named like cleanup.txt below a directory starting with '.'."""
    return control_files.filter(K.has_dot_directory("key") & K.file_name_of("key").contains(K.CLEANUP_FILE))


def purge_outcomes(control_files: DataFrame, catalog_tables: DataFrame, settings: DataFrame) -> DataFrame:
    """Every non-blank cleanup line with its outcome: dropped, absent or error."""
    lines = numbered_lines(file_versions(cleanup_files(control_files)))
    parts = F.split(F.col("line"), "/", -1)
    valid = (F.size(parts) == 2) & (F.get(parts, 0) != "") & (F.get(parts, 1) != "")
    db = settings.select("bucket", "database")
    p = (lines.join(db, "bucket", "left")
         .withColumns({"source": F.when(valid, F.get(parts, 0)),
                       "dataset": F.when(valid, F.get(parts, 1)),
                       "valid": valid}))
    p = p.withColumn("table_name", K.table_name_of(F.col("dataset")))
    registered = (catalog_tables.select("database", "table_name").distinct()
                  .withColumn("_registered", F.lit(True)))
    p = p.join(registered, ["database", "table_name"], "left")
    applies = F.col("valid") & F.col("database").isNotNull() & F.col("_registered").isNotNull()
    first = Window.partitionBy("database", "table_name", applies).orderBy(*PURGE_ORDER)
    p = p.withColumn("_first", F.when(applies, F.row_number().over(first) == 1))
    outcome = (F.when(~F.col("valid") | F.col("database").isNull(), F.lit("error"))
               .when(F.coalesce("_first", F.lit(False)), F.lit("dropped"))
               .otherwise(F.lit("absent")))
    return p.select(*[c for c in PURGE_COLUMNS if c != "outcome"], outcome.alias("outcome"))


def registration_lag(objects: DataFrame, settings: DataFrame, catalog_partitions: DataFrame) -> DataFrame:
    """Per table: hours from a partition's first landed file to its registration, and unregistered ones."""
    db = settings.filter(F.col("database").isNotNull()).select("bucket", "database")
    listed = (objects.filter(F.col("action") == "catalog").join(db, "bucket")
              .groupBy("database", "table_name", F.to_json("partition_values").alias("pv"))
              .agg(F.min("modified_at").alias("first_landed")))
    registered = (catalog_partitions
                  .select("database", "table_name", F.to_json(partition_list("partition_values")).alias("pv"),
                          "registered_at")
                  .groupBy("database", "table_name", "pv").agg(F.min("registered_at").alias("registered_at")))
    lag = (F.unix_micros("registered_at") - F.unix_micros("first_landed")) / F.lit(3_600_000_000.0)
    j = listed.join(registered, ["database", "table_name", "pv"], "left").withColumn("lag_hours", lag)
    return (j.groupBy("database", "table_name").agg(
        F.count("registered_at").alias("partitions"),
        F.avg("lag_hours").alias("mean_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.count_if(F.col("registered_at").isNull()).alias("unregistered"))
        .filter(F.col("partitions") > 0))


def discover_datasets(objects: DataFrame, settings: DataFrame, catalog_tables: DataFrame, catalog_partitions: DataFrame) -> DataFrame:
    """Every landed dataset with what the catalog needs for it: a new table, its unseen partitions, or nothing.

    A dataset is known when a table of its database lies at its place. Objects
    are first counted by partition, so a large dataset is spread over its partitions.
    """
    listed = listed_entries(objects, settings).groupBy("bucket", "source", "domain", "database", "table_name", "pv").agg(
        F.count(F.lit(1)).alias("files"), F.collect_set("extension").alias("formats"))
    seen = catalog_partitions.select("database", "table_name", F.to_json(partition_list("partition_values")).alias("pv")).distinct()
    tables = catalog_tables.select("database", "location").distinct().withColumn("_known", F.lit(True))
    is_new = (F.col("pv") != "[]") & F.col("_seen").isNull()
    datasets = (listed.join(seen.withColumn("_seen", F.lit(True)), ["database", "table_name", "pv"], "left")
                .groupBy("bucket", "source", "domain", "database", "table_name")
                .agg(F.sum("files").alias("files"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("formats")))).alias("formats"),
                     F.count_if(is_new).alias("new_partitions"))
                .withColumn("location", F.concat(F.lit("s3://"), "bucket", F.lit("/"), "source", F.lit("/"), "domain", F.lit("/"))))
    known = F.col("_known").isNotNull()
    step = F.when(~known, "create_table").when(F.col("new_partitions") > 0, "add_partitions").otherwise("none")
    return datasets.join(tables, ["database", "location"], "left").select(
        "bucket", "source", "domain", "database", "table_name", "files", "formats", known.alias("known"), "new_partitions", step.alias("next_step"))


def replayed_tables(objects: DataFrame, settings: DataFrame, catalog_tables: DataFrame, purges: DataFrame) -> DataFrame:
    """Which tables are registered after all landings and purges in time order; ``purges`` are outcomes of cleanup lines.

    A purge drops a table until a file lands after it. The table then takes all
    its files back, since purges leave them in place.
    """
    table = ["database", "table_name"]
    landed = listed_entries(objects, settings).groupBy(*table).agg(
        F.max("modified_at").alias("landed_at"), F.count(F.lit(1)).alias("files"),
        F.count_distinct(F.when(F.size("partition_values") > 0, F.col("pv"))).alias("partitions"))
    purged = purges.filter(F.col("outcome").isin("dropped", "absent")).groupBy(*table).agg(F.max("modified_at").alias("purged_at"))
    known = catalog_tables.select(*table).distinct().withColumn("_known", F.lit(True))
    is_registered = F.coalesce(F.col("landed_at") >= F.coalesce("purged_at", "landed_at"), F.lit(False))
    was_known = F.col("_known").isNotNull()
    status = (F.when(is_registered, F.when(was_known, "kept").otherwise("added")).otherwise(F.when(was_known, "dropped").otherwise("absent")))
    return landed.join(known, table, "full_outer").join(purged, table, "left").select(
        *table, is_registered.alias("registered"), status.alias("status"), "purged_at",
        *(F.when(is_registered, F.col(c)).otherwise(0).alias(c) for c in ("files", "partitions")))

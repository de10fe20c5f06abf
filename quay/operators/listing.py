"""Reports over the bucket listing: storage, volume, lateness, naming and layout.

Inputs are distinct listed objects (one row per bucket and key) with their
classification. Each report is a grouping with map-side partial aggregation,
so a bucket or dataset holding a large share of the objects is combined inside
every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quay.functions import keys as K
from quay.operators.stats import consecutive_gaps, exact_median, null_safe_join, running_sum

DATASET = ["bucket", "source", "domain"]
ONE_MIB = 1048576


def files_only(objects: DataFrame) -> DataFrame:
    """Leave out folder markers (keys ending in '/')."""
    return objects.filter(~F.col("key").endswith("/"))


def data_objects(objects: DataFrame) -> DataFrame:
    """Objects that feed datasets: marked catalog or convert."""
    return objects.filter(F.col("action").isin("catalog", "convert"))


def whole_days(later: Column, earlier: Column) -> Column:
    """Whole days (rounded down) from ``earlier`` to ``later``."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(86_400_000_000)).cast("int")


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def latest_modified(objects: DataFrame) -> Column:
    """Scalar: greatest modified_at of the whole listing."""
    return objects.agg(F.max("modified_at")).scalar()


def tenant_storage_summary(objects: DataFrame, settings: DataFrame) -> DataFrame:
    """Per bucket: objects, bytes, datasets and files by routing action (folder markers left out)."""
    o = files_only(objects)
    action = F.col("action")
    per_bucket = o.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size").alias("bytes"),
        F.count_distinct(F.when(action.isin("catalog", "convert"), F.struct("source", "domain"))).alias("datasets"),
        F.count_if(action == "catalog").alias("catalog_files"),
        F.count_if(action == "convert").alias("convert_files"),
        F.count_if(action == "ignore").alias("ignored_files"),
        F.count_if(action.isin("access", "purge")).alias("control_files"))
    return per_bucket.join(settings.select("bucket", "tenant"), "bucket", "left").select(
        "bucket", "tenant", "objects", "bytes", "datasets", "catalog_files", "convert_files",
        "ignored_files", "control_files")


def dataset_volumes(objects: DataFrame) -> DataFrame:
    """Bytes and files per dataset of catalogable or convertible objects."""
    return data_objects(objects).groupBy(*DATASET).agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("files"))


def top_datasets_by_volume(objects: DataFrame, settings: DataFrame, top: int = 10) -> DataFrame:
    """Each tenant's largest datasets by bytes (ties: more files, then names)."""
    vol = dataset_volumes(objects).join(
        settings.filter(F.col("tenant").isNotNull()).select("bucket", "tenant"), "bucket")
    w = Window.partitionBy("tenant").orderBy(F.desc("bytes"), F.desc("files"), *DATASET)
    return (vol.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
            .select("tenant", "rank", *DATASET, "bytes", "files"))


def _value_of(keys: Column, values: Column, name: str) -> Column:
    return F.get(values, F.array_position(keys, name).cast("int") - 1)


def _period(year: Column, month: Column, day: Column, year_re: str, part_re: str) -> tuple[Column, Column]:
    """Start date of the period the values name and its length unit, or nulls when invalid."""
    y_ok = year.rlike(year_re)
    m_ok = month.rlike(part_re)
    d_ok = day.rlike(part_re)
    text = (F.when(day.isNotNull(), F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")))
            .when(month.isNotNull(), F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lit("01")))
            .otherwise(F.concat_ws("-", year, F.lit("01"), F.lit("01"))))
    valid = (y_ok & F.when(month.isNotNull(), m_ok).otherwise(day.isNull())
             & F.when(day.isNotNull(), d_ok).otherwise(F.lit(True)))
    start = F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))
    unit = F.when(day.isNotNull(), F.lit("day")).when(month.isNotNull(), F.lit("month")).otherwise(F.lit("year"))
    return start, unit


def partition_period_end(keys: Column, values: Column) -> Column:
    """UTC end of the date period the partition directories name, or null.

    Named keys year/month/day (year required), ``dt`` as yyyy-MM-dd, or bare
    directories partition_0/1/2 as four, two and two digits.
    """
    y, m, d = (_value_of(keys, values, n) for n in ("year", "month", "day"))
    named_start, named_unit = _period(y, m, d, r"^\d{4}$", r"^\d{1,2}$")
    p0, p1, p2 = (_value_of(keys, values, f"partition_{i}") for i in range(3))
    pos_start, pos_unit = _period(p0, p1, p2, r"^\d{4}$", r"^\d{2}$")
    dt = _value_of(keys, values, "dt")
    dt_start = F.when(dt.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(dt, "yyyy-MM-dd"))
    start = (F.when(y.isNotNull(), named_start).when(dt.isNotNull(), dt_start)
             .when(p0.isNotNull(), pos_start))
    unit = (F.when(y.isNotNull(), named_unit).when(dt.isNotNull(), F.lit("day"))
            .when(p0.isNotNull(), pos_unit))
    end = (F.when(unit == "day", F.date_add(start, 1))
           .when(unit == "month", F.add_months(start, 1))
           .when(unit == "year", F.add_months(start, 12)))
    return F.to_timestamp(end)


def partition_lateness_report(objects: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per dataset: files whose partitions name a date, how many land over a day late, and the worst delay."""
    o = objects.filter(F.col("action") == "catalog").withColumn(
        "period_end", partition_period_end(F.col("partition_keys"), F.col("partition_values")))
    o = o.filter(F.col("period_end").isNotNull()).withColumn(
        "lateness_hours", hours_between(F.col("modified_at"), F.col("period_end")))
    return o.groupBy(*DATASET).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("lateness_hours") > late_hours).alias("late_files"),
        F.max("lateness_hours").alias("max_lateness_hours"),
    ).withColumn("late_share", F.col("late_files") / F.col("files"))


def hourly_landing_volume(objects: DataFrame, settings: DataFrame) -> DataFrame:
    """Objects and bytes per tenant and UTC hour of landing."""
    o = files_only(objects).join(settings.select("bucket", "tenant"), "bucket", "left")
    return o.groupBy("tenant", F.date_trunc("hour", "modified_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").alias("bytes"))


def file_size_quantiles(objects: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Objects, bytes and approximate size percentiles per extension."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return files_only(objects).groupBy("extension").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").alias("total_bytes"), q.alias("q")).select(
        "extension", "objects", "total_bytes",
        *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def key_naming_violations(objects: DataFrame) -> DataFrame:
    """Keys breaking the naming conventions, with the sorted list of broken rules."""
    o = files_only(objects)
    key, name = F.col("key"), F.col("file_name")
    raw_ext = F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise(name)
    dots = F.size(F.split(name, r"\.", -1)) - 1
    rules = [
        ("no_tenant", K.tenant_of("bucket").isNull()),
        ("shallow", F.size(K.segments(key)) < 3),
        ("space", key.contains(" ")),
        ("non_ascii", key.rlike(r"[^\x00-\x7F]")),
        ("long", F.length(key) > 200),
        ("bare_partition", F.exists(K.partition_dirs(key), lambda s: ~s.contains("="))),
        ("empty_partition_value", F.exists(F.col("partition_values"), lambda v: v.isNull())),
        ("multi_dot", (dots >= 2) & ~name.endswith(".csv.gz")),
        ("upper_extension", raw_ext != F.lower(raw_ext)),
        ("no_extension", ~name.contains(".")),
    ]
    broken = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in rules])))
    return o.select("bucket", "key", broken.alias("violations")).filter(F.size("violations") > 0)


def mixed_format_datasets(objects: DataFrame) -> DataFrame:
    """Datasets whose catalogable files have more than one extension, with counts per extension."""
    per_ext = (objects.filter(F.col("action") == "catalog")
               .groupBy(*DATASET, "extension").agg(F.count(F.lit(1)).alias("n")))
    return (per_ext.groupBy(*DATASET).agg(
        F.sum("n").alias("files"), F.count(F.lit(1)).alias("kinds"),
        F.transform(F.array_sort(F.collect_list(F.struct("extension", "n"))),
                    lambda e: F.concat_ws(":", e["extension"], e["n"].cast("string"))).alias("extensions"))
        .filter(F.col("kinds") > 1).select(*DATASET, F.col("files").cast("bigint"), "extensions"))


def small_files_report(objects: DataFrame, min_files: int = 10, small: int = ONE_MIB) -> DataFrame:
    """Directories of at least ``min_files`` catalogable files whose median size is below ``small``."""
    o = objects.filter(F.col("action") == "catalog").withColumn("directory", K.directory_of("key"))
    med = exact_median(o, ["bucket", "directory"], "size", "median_bytes")
    agg = o.groupBy("bucket", "directory").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("total_bytes"),
        F.count_if(F.col("size") < small).alias("small_files"))
    return (agg.join(med, ["bucket", "directory"])
            .filter((F.col("files") >= min_files) & (F.col("median_bytes") < small))
            .select("bucket", "directory", "files", "total_bytes", "median_bytes", "small_files"))


def conversion_backlog(objects: DataFrame) -> DataFrame:
    """Convert objects whose archived original is not in the listing."""
    conv = objects.filter(F.col("action") == "convert").withColumn("archive_key", K.archive_key_of("key"))
    listed = objects.select("bucket", F.col("key").alias("archive_key"))
    latest = latest_modified(objects)
    return conv.join(listed, ["bucket", "archive_key"], "left_anti").select(
        "bucket", "key", "converter", "extension", "modified_at",
        whole_days(latest, F.col("modified_at")).alias("age_days"))


def dataset_freshness(objects: DataFrame) -> DataFrame:
    """Per dataset: files, first and last landing, active days, days since last landing, median gap."""
    o = data_objects(objects)
    latest = latest_modified(objects)
    agg = o.groupBy(*DATASET).agg(
        F.count(F.lit(1)).alias("files"),
        F.min("modified_at").alias("first_at"), F.max("modified_at").alias("last_at"),
        F.count_distinct(F.to_date("modified_at")).cast("int").alias("active_days"))
    gaps = consecutive_gaps(o.select(*DATASET, "modified_at").distinct(), DATASET, "modified_at")
    med = exact_median(gaps.withColumn("gap_hours", F.col("gap_micros") / F.lit(3_600_000_000.0)),
                       DATASET, "gap_hours", "median_gap_hours")
    return agg.join(med, DATASET, "left").select(
        *DATASET, "files", "first_at", "last_at", "active_days",
        whole_days(latest, F.col("last_at")).alias("days_since_last"), "median_gap_hours")


def upload_bursts(objects: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """Split each dataset's landings into sessions separated by more than ``quiet_minutes``.

    A landing starts a burst when the gap to the previous landing of its
    dataset exceeds the quiet period; burst numbers are running sums of those
    starts. Both steps use the range-partitioned helpers, so a dataset holding
    a large share of all objects is spread over many tasks.
    """
    o = data_objects(objects).select(*DATASET, "modified_at", "size",
                                     F.concat_ws("/", "bucket", "key").alias("_id"))
    ranked = running_sum(o, DATASET, ["modified_at", "_id"], F.lit(1).cast("bigint"), "_rank")
    prev = ranked.select(*DATASET, (F.col("_rank") + 1).alias("_rank"), F.col("modified_at").alias("_prev"))
    with_prev = null_safe_join(ranked, prev, [*DATASET, "_rank"], "left")
    gap = F.unix_micros("modified_at") - F.unix_micros("_prev")
    start = F.when(F.col("_prev").isNull() | (gap > F.lit(quiet_minutes * 60_000_000)), 1).otherwise(0)
    numbered = running_sum(with_prev, DATASET, ["_rank"], start.cast("bigint"), "burst_no")
    return numbered.groupBy(*DATASET, F.col("burst_no").cast("int").alias("burst_no")).agg(
        F.min("modified_at").alias("start_at"), F.max("modified_at").alias("end_at"),
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def detect_landing_anomalies(objects: DataFrame, settings: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-scores (median and MAD) of each tenant's daily object counts.

    The calendar spans the whole listing; days without objects count 0. A
    tenant's daily counts are bounded by the number of days in the span, so
    exact medians are plain per-tenant percentiles.
    """
    o = files_only(objects).join(settings.filter(F.col("tenant").isNotNull()).select("bucket", "tenant"), "bucket")
    span = objects.agg(F.min(F.to_date("modified_at")).alias("lo"), F.max(F.to_date("modified_at")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    counts = o.groupBy("tenant", F.to_date("modified_at").alias("day")).agg(F.count(F.lit(1)).alias("objects"))
    calendar = _tenant_days(counts.select("tenant").distinct(), days)
    daily = calendar.join(counts, ["tenant", "day"], "left").fillna(0, ["objects"])
    m = daily.groupBy("tenant").agg(F.percentile("objects", 0.5).alias("median"))
    dev = daily.join(m, "tenant").withColumn("absdev", F.abs(F.col("objects") - F.col("median")))
    d = dev.groupBy("tenant").agg(F.percentile("absdev", 0.5).alias("mad"))
    scored = dev.join(d, "tenant").withColumn("score", (F.col("objects") - F.col("median")) / (1.4826 * F.col("mad")))
    return scored.filter((F.col("mad") > 0) & (F.abs("score") > threshold)).select(
        "tenant", "day", F.col("objects").cast("bigint"), F.col("median").cast("double"),
        F.col("mad").cast("double"), "score")


def _tenant_days(tenants: DataFrame, days: DataFrame) -> DataFrame:
    """Every tenant with every day of the listing's span (the day list is one array value)."""
    all_days = days.agg(F.collect_list("day")).scalar()
    return tenants.withColumn("day", F.explode(all_days))


def table_name_collisions(objects: DataFrame, settings: DataFrame) -> DataFrame:
    """Catalog tables that more than one landed dataset would feed."""
    o = data_objects(objects).join(
        settings.filter(F.col("database").isNotNull()).select("bucket", "database"), "bucket")
    ds = o.select("database", "table_name", F.concat_ws("/", *DATASET).alias("ds")).distinct()
    return (ds.groupBy("database", "table_name").agg(F.array_sort(F.collect_list("ds")).alias("datasets"))
            .withColumn("datasets_count", F.size("datasets").cast("int"))
            .filter(F.col("datasets_count") > 1))


def landing_summary(objects: DataFrame) -> DataFrame:
    """Daily files and bytes per dataset, by the UTC date objects landed."""
    return data_objects(objects).groupBy(F.to_date("modified_at").alias("landing_date"), *DATASET).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def partition_layouts(objects: DataFrame) -> DataFrame:
    """Per dataset and sequence of partition keys: its files, their time span, and the dataset's number of sequences.

    Counting the sequences works on one row per dataset and sequence, so a
    dataset with most of the files is summed up before it meets in one place.
    """
    dataset = ["bucket", "source", "domain"]
    rows = objects.filter(F.col("action").isin("catalog", "convert")).groupBy(*dataset, "partition_keys").agg(
        F.count(F.lit(1)).alias("files"), F.min("modified_at").alias("first_at"), F.max("modified_at").alias("last_at"))
    return rows.withColumn("layouts", F.count(F.lit(1)).over(Window.partitionBy(*dataset)))

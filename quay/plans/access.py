"""Access-control jobs: statement log, effective grants, matrices and governed reads."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.functions.text import file_versions, version_changes
from quay.operators import grants as G
from quay.operators.catalog import cleanup_files
from quay.operators.classify import classify_objects
from quay.operators.lake_replica import cell_values, copy_files
from quay.operators.quality import label_values
from quay.operators.query_guard import null_on_error
from quay.operators.registry import TABLE, landed_tables, table_files
from quay.operators.settings import resolve_bucket_settings
from quay.operators.subscriptions import subscriber_messages
from quay.plans.routing import control_settings as bucket_settings
from quay.plans.routing import settings_tables
from quay.session import fresh_dir
from quay.sources.catalog_state import load_state, save_state
from quay.sources.landing import read_table
from quay.sources.notifications import decode_notifications

GOVERNED_PRINCIPAL = "analyst"


def statement_log(spark: SparkSession, root: str) -> DataFrame:
    """Every access-file line of the control files as a statement row."""
    return G.grant_log(read_table(spark, root, "control_files"))


def grants_of(spark: SparkSession, root: str, log: DataFrame | None = None) -> DataFrame:
    """Effective grants folded from the statement log."""
    log = statement_log(spark, root) if log is None else log
    return G.effective_grants(G.statement_tuples(log, bucket_settings(spark, root)))


def parse_grant_statements(spark: SparkSession, root: str) -> DataFrame:
    """Parse every access-file line into a statement row and write the statement log table."""
    out = fresh_dir(spark, "grant_log")
    statement_log(spark, root).select(*G.STATEMENT_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


def apply_access_control_files(spark: SparkSession, root: str) -> DataFrame:
    """Fold all access files into the effective grants table (and keep rejected lines in the log)."""
    out = fresh_dir(spark, "grants")
    log = statement_log(spark, root)
    log.filter(F.col("error").isNotNull()).select(*G.STATEMENT_COLUMNS).write.parquet(f"{out}/rejected")
    grants_of(spark, root, log).select(*G.GRANT_COLUMNS).write.parquet(f"{out}/effective")
    return spark.read.parquet(f"{out}/effective")


def grant_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail per tuple: every grant and revoke, marking the ones that changed access."""
    return G.grant_history(G.statement_tuples(statement_log(spark, root), bucket_settings(spark, root)))


def list_table_grants(spark: SparkSession, root: str) -> DataFrame:
    """Each table's effective permissions per principal."""
    return G.list_grants(grants_of(spark, root))


def table_access_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Open, full, partial or denied for every catalogued table and named principal."""
    log = statement_log(spark, root)
    return G.table_access_matrix(read_table(spark, root, "catalog_tables"), log, grants_of(spark, root, log),
                                 bucket_settings(spark, root))


def column_visibility_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Which principals can read each catalogued column, in all rows or some."""
    log = statement_log(spark, root)
    return G.column_visibility_matrix(read_table(spark, root, "catalog_tables"), log,
                                      grants_of(spark, root, log), bucket_settings(spark, root))


def governed_view(spark: SparkSession, root: str, table: str, principal: str) -> DataFrame:
    """``table`` as ``principal`` may see it: hidden cells null, rows with nothing visible dropped."""
    df = read_table(spark, root, table)
    policy = G.CellPolicy(df, G.principal_grants(grants_of(spark, root), table, principal))
    return policy, df


def governed_query(spark: SparkSession, root: str) -> DataFrame:
    """Orders and total price per priority as 'analyst' sees the orders table.

    Column masks and the row predicate are applied before the aggregation, so
    cells the principal may not see neither count nor filter.
    """
    policy, orders = governed_view(spark, root, "orders", GOVERNED_PRINCIPAL)
    prio_visible = policy.visible("o_orderpriority")
    price_visible = policy.visible("o_totalprice")
    if not policy.any_grant:
        prio_visible = F.lit(False)
    with null_on_error(spark):
        seen = orders.select(F.col("o_orderpriority"),
                             F.when(price_visible, F.col("o_totalprice").cast("decimal(18,2)")).alias("price"),
                             prio_visible.alias("_visible")).filter(F.col("_visible")).alias("governed_orders")
    return seen.groupBy("o_orderpriority").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price").cast("decimal(18,2)").alias("total"))


# The shared reference tables grant statements may name besides catalogued lake tables.
SHARED_TABLES = ["customer", "orders", "lineitem", "part", "supplier", "nation", "region", "events"]


def shared_table_columns(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, column_name) of the shared tables, from their schemas (a few dozen rows)."""
    rows = [(t, c.lower()) for t in SHARED_TABLES for c in read_table(spark, root, t).columns]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def grant_reference_errors(spark: SparkSession, root: str) -> DataFrame:
    """Grant and revoke statements naming unknown tables or columns."""
    return G.reference_errors(statement_log(spark, root), bucket_settings(spark, root),
                              read_table(spark, root, "catalog_tables"), shared_table_columns(spark, root))


def access_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per access-file version: lines, grants, revokes, lists, rejected lines, tables and principals named."""
    return G.access_file_summary(statement_log(spark, root))


GOVERNED_SQL = """
SELECT o.o_orderstatus, e.event_type, count(*) AS pairs, count(DISTINCT e.user_id) AS users
FROM orders o JOIN events e ON o.o_custkey = e.user_id
GROUP BY o.o_orderstatus, e.event_type
"""


def run_governed_sql(spark: SparkSession, root: str, principal: str = GOVERNED_PRINCIPAL, text: str = GOVERNED_SQL,
                     tables: tuple[str, ...] = ("orders", "events")) -> DataFrame:
    """Run SQL text over the shared tables as ``principal`` may see them; by default, orders and users per event type."""
    loaders = {name: lambda session, name=name: read_table(session, root, name) for name in tables}
    return G.governed_sql(spark, grants_of(spark, root), loaders, principal, text)


def control_file_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each access or cleanup file's versions in write order, with the lines that each one added and removed."""
    files = read_table(spark, root, "control_files")
    return version_changes(file_versions(G.access_files(files).unionByName(cleanup_files(files))))


def notify_subscribers(spark: SparkSession, root: str, publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Tell each principal which landed files they could read when each file landed.

    ``publish`` sends the messages (columns ``key``, the principal, and
    ``value``, JSON text) to a topic or queue; without it they are written as files.
    """
    landed = classify_objects(decode_notifications(read_table(spark, root, "notices")))
    landed = landed.filter(F.col("error").isNull() & F.col("event_time").isNotNull() & (F.col("action") == "catalog"))
    settings = resolve_bucket_settings(landed, *settings_tables(spark, root)).select("bucket", "database")
    tuples = G.statement_tuples(statement_log(spark, root), bucket_settings(spark, root))
    out = fresh_dir(spark, "subscriber_messages")
    subscriber_messages(landed.join(settings.filter(F.col("database").isNotNull()), "bucket"), tuples).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    messages = rows.select(F.col("principal").alias("key"), F.to_json(F.struct(*rows.columns)).alias("value"))
    if publish:
        publish(messages)
    else:
        messages.write.option("compression", "gzip").json(f"{out}/messages")
    return rows


def export_granted_tables(spark: SparkSession, root: str, exports: str | None = None) -> DataFrame:
    """Export to each principal the cells of every shared table that it may read, as files of its own.

    With an ``exports`` folder, each run adds its files there and then a new
    ``index``, which names the current folder of every principal and table. So
    a stopped run leaves the last exports in force, and those without a grant
    are no longer named. Folders of earlier runs stay until storage expires them.
    """
    exports = exports or fresh_dir(spark, "exports")
    readable = grants_of(spark, root).filter(F.col("permission").isin(*G.READ_PERMISSIONS) & F.col("table_name").isin(*SHARED_TABLES))
    allowed: dict[str, dict[str, list]] = {}
    for g in readable.select("table_name", "principal", "scope", "item").distinct().collect():  # grants in force only
        allowed.setdefault(g["table_name"], {}).setdefault(g["principal"], []).append(g)
    summaries = [spark.createDataFrame([], "table_name string, principal string, rows bigint, columns array<string>, filled bigint, path string")]
    run = uuid.uuid4().hex[:12]
    for name, grants in sorted(allowed.items()):
        table = read_table(spark, root, name)
        path = f"{exports}/{name}/{run}"
        summary = G.export_table(table, {principal: G.CellPolicy(table, mine) for principal, mine in grants.items()}, path)
        summaries.append(summary.withColumns({"table_name": F.lit(name), "path": F.lit(path)}))
    save_state(reduce(DataFrame.unionByName, summaries).coalesce(1), exports, "index")
    return load_state(spark, exports, "index", summaries[0]).select("principal", "table_name", "rows", "columns", "filled")


def personal_data_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Landed columns that hold personal data, whether everyone can read them, and who was granted them."""
    bodies, catalog = read_table(spark, root, "file_bodies"), read_table(spark, root, "catalog_tables")
    settings = resolve_bucket_settings(bodies, *settings_tables(spark, root))
    out = fresh_dir(spark, "personal_data")
    feeding = table_files(bodies, settings, catalog).select("bucket", "key", *TABLE, F.col("extension").alias("input_format")).distinct()
    records, _ = copy_files(bodies, feeding)
    label_values(cell_values(records), [*TABLE, "column_name"]).write.parquet(f"{out}/labels")
    registered = landed_tables(bodies, settings, catalog).select(*TABLE, F.inline(F.arrays_zip(F.col("columns").alias("column_name"), F.col("types").alias("type"))))
    texts = registered.filter("type = 'string'").drop("type")
    labels = spark.read.parquet(f"{out}/labels").join(texts, [*TABLE, "column_name"])
    log = statement_log(spark, root)
    G.column_readers(labels, grants_of(spark, root, log), log, bucket_settings(spark, root)).write.parquet(f"{out}/exposure")
    return spark.read.parquet(f"{out}/exposure").select(*TABLE, "column_name", "label", "open", "readers")

"""Access control from tenants' statement files: parse, fold, list, and enforce.

Statement forms (keywords ignore case; tokens split on white space)::

    GRANT|REVOKE <permission> ON <table> [COLUMNS a, b, ... | ROWS <predicate>] TO <principal>
    LIST GRANT ON <table> [TO <principal>]

Parsing is a set of array expressions over the tokens of each line (no parser,
no UDF). Folding keeps, for every (database, table, principal, permission,
scope, item), the last statement in write order; revoking removes only the same
scope and item. Enforcement turns a principal's grants on one table into
column masks and a row predicate, applied before any user query runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quay.functions import keys as K
from quay.functions.text import file_versions, numbered_lines
from quay.operators.query_guard import checked_query, is_row_condition, null_on_error

STATEMENT_COLUMNS = ["bucket", "key", "modified_at", "line_no", "line", "verb", "permission", "table_name",
                     "scope", "columns", "predicate", "principal", "error"]
GRANT_COLUMNS = ["database", "table_name", "principal", "permission", "scope", "item", "granted_at"]
TUPLE = ["database", "table_name", "principal", "permission", "scope", "item"]
WRITE_ORDER = ["modified_at", "bucket", "key", "version", "line_no"]

# Permissions that allow reading a table's data.
READ_PERMISSIONS = ["SELECT", "ALL"]


def access_files(control_files: DataFrame) -> DataFrame:
    """Access-control files: named like access-config.txt below a directory starting with '.'."""
    return control_files.filter(K.has_dot_directory("key") & K.file_name_of("key").contains(K.ACCESS_FILE))


def parse_statements(lines: DataFrame) -> DataFrame:
    """Turn numbered, trimmed, non-blank lines into typed statement rows.

    Malformed lines keep ``error`` and, when a token follows ON, the table name.
    """
    toks = F.split(F.col("line"), r"(?U)\s+")
    up = F.transform(toks, lambda t: F.upper(t))
    n = F.size(toks)
    rev_to = F.array_position(F.reverse(up), "TO")
    last_to = F.when(rev_to > 0, n - rev_to)          # 0-based index of the last TO
    first_on = F.array_position(up, "ON")              # 1-based, so it indexes the next token

    def tok(i):
        return F.get(toks, i)

    def utok(i):
        return F.get(up, i)

    verb0 = utok(0)
    is_gr = verb0.isin("GRANT", "REVOKE")
    is_list = verb0 == "LIST"
    gr_shape = is_gr & (n >= 6) & (utok(2) == "ON") & (last_to == n - 2) & (last_to >= 4)
    table_scope = gr_shape & (last_to == 4)
    body = F.slice(toks, F.lit(6), F.greatest(last_to - 5, F.lit(0)))
    body_text = F.array_join(body, " ")
    col_list = F.transform(
        F.filter(F.transform(F.split(body_text, ","), lambda c: F.trim(c)), lambda c: c != ""),
        lambda c: F.lower(c))
    col_scope = gr_shape & (last_to > 4) & (utok(4) == "COLUMNS")
    row_scope = gr_shape & (last_to > 4) & (utok(4) == "ROWS")
    col_ok = col_scope & (F.size(col_list) > 0)
    row_ok = row_scope & (last_to > 5)
    list_ok = is_list & (utok(1) == "GRANT") & (utok(2) == "ON") & (
        (n == 4) | ((n == 6) & (utok(4) == "TO")))
    gr_ok = table_scope | col_ok | row_ok
    ok = gr_ok | list_ok

    error = (F.when(ok, F.lit(None).cast("string"))
             .when(~(is_gr | is_list), F.lit("unknown verb"))
             .when(is_gr & last_to.isNull(), F.lit("missing TO"))
             .when(col_scope | row_scope, F.lit("empty column list or predicate"))
             .otherwise(F.lit("malformed statement")))
    table_any = F.when(first_on > 0, F.lower(F.get(toks, first_on)))
    return lines.select(
        *[c for c in lines.columns if c != "text"],
        F.when(ok, F.when(is_list, F.lit("LIST")).otherwise(verb0)).alias("verb"),
        F.when(gr_ok, utok(1)).alias("permission"),
        F.when(ok, F.lower(tok(3))).otherwise(table_any).alias("table_name"),
        F.when(table_scope, F.lit("table")).when(col_ok, F.lit("column"))
        .when(row_ok, F.lit("row")).alias("scope"),
        F.when(col_ok, col_list).alias("columns"),
        F.when(row_ok, body_text).alias("predicate"),
        F.when(gr_ok, tok(n - 1)).when(list_ok & (n == 6), tok(5)).alias("principal"),
        error.alias("error"),
        F.upper(tok(0)).alias("first_token"),
    )


def grant_log(control_files: DataFrame) -> DataFrame:
    """Every non-blank line of every access file version as a statement row; repeated file rows count once."""
    return parse_statements(numbered_lines(file_versions(access_files(control_files))))


def statement_tuples(log: DataFrame, settings: DataFrame) -> DataFrame:
    """Valid GRANT/REVOKE statements in buckets with a database, one row per affected tuple."""
    st = log.filter(F.col("error").isNull() & F.col("verb").isin("GRANT", "REVOKE"))
    db = settings.filter(F.col("database").isNotNull()).select("bucket", "database")
    st = st.join(db, "bucket")
    item = (F.when(F.col("scope") == "table", F.array(F.lit("")))
            .when(F.col("scope") == "column", F.col("columns"))
            .otherwise(F.array(F.col("predicate"))))
    return st.select("database", "table_name", "principal", "permission", "scope",
                     F.explode(F.array_distinct(item)).alias("item"), "verb", *WRITE_ORDER)


def effective_grants(tuples: DataFrame) -> DataFrame:
    """The last statement per tuple wins; keep tuples whose last statement is a GRANT."""
    order = F.struct(*WRITE_ORDER)
    last = tuples.groupBy(*TUPLE).agg(F.max_by(F.struct("verb", "modified_at"), order).alias("last"))
    return (last.filter(F.col("last.verb") == "GRANT")
            .select(*TUPLE, F.col("last.modified_at").alias("granted_at")))


def grant_history(tuples: DataFrame) -> DataFrame:
    """Every statement per tuple in write order, marking those that changed access."""
    w = Window.partitionBy(*TUPLE).orderBy(*WRITE_ORDER)
    granted = F.col("verb") == "GRANT"
    prev = F.lag(granted).over(w)
    seq = F.row_number().over(w)
    return tuples.select(
        *TUPLE, seq.cast("int").alias("seq"), "verb", "modified_at", granted.alias("granted_after"),
        F.when(prev.isNull(), granted).otherwise(granted != prev).alias("changed"))


def list_grants(grants: DataFrame) -> DataFrame:
    """Per table, principal and permission: whole-table flag, granted columns and row predicates."""
    def items(scope: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("scope") == scope, F.col("item"))))
    return grants.groupBy("database", "table_name", "principal", "permission").agg(
        F.bool_or(F.col("scope") == "table").alias("table_granted"),
        items("column").alias("columns"),
        items("row").alias("predicates"))


def named_principals(log: DataFrame) -> DataFrame:
    """Distinct principals named by statement lines without error."""
    return log.filter(F.col("error").isNull() & F.col("principal").isNotNull()).select("principal").distinct()


def closed_tables(log: DataFrame, settings: DataFrame) -> DataFrame:
    """(database, table_name) named by any non-LIST line, valid or not, in a bucket with a database."""
    named = log.filter(F.col("table_name").isNotNull() & (F.coalesce(F.col("first_token"), F.lit("")) != "LIST"))
    db = settings.filter(F.col("database").isNotNull()).select("bucket", "database")
    return named.join(db, "bucket").select("database", "table_name").distinct()


def _read_grant_summary(grants: DataFrame) -> DataFrame:
    """Per (database, table, principal): read grants of table, column and row scope."""
    g = grants.filter(F.col("permission").isin(*READ_PERMISSIONS))
    return g.groupBy("database", "table_name", "principal").agg(
        F.bool_or(F.col("scope") == "table").alias("has_table"),
        F.bool_or(F.col("scope") == "row").alias("has_row"),
        F.collect_set(F.when(F.col("scope") == "column", F.col("item"))).alias("granted_columns"))


def _with_principals(tables: DataFrame, log: DataFrame) -> DataFrame:
    """Pair every table with every named principal.

    The principals are a distinct list taken from statement files (a bounded
    dimension), attached as one array value and exploded next to each table.
    """
    principals = named_principals(log).agg(F.array_sort(F.collect_list("principal"))).scalar()
    return tables.withColumn("principal", F.explode(principals))


def table_access_matrix(catalog_tables: DataFrame, log: DataFrame, grants: DataFrame,
                        settings: DataFrame) -> DataFrame:
    """For every catalogued table and named principal: open, full, partial or denied."""
    tables = catalog_tables.select("database", F.col("table_name").alias("catalog_name"),
                                   F.lower("table_name").alias("table_name")).distinct()
    closed = closed_tables(log, settings).withColumn("closed", F.lit(True))
    pairs = _with_principals(tables, log)
    j = (pairs.join(closed, ["database", "table_name"], "left")
         .join(_read_grant_summary(grants), ["database", "table_name", "principal"], "left"))
    access = (F.when(F.col("closed").isNull(), F.lit("open"))
              .when(F.coalesce(F.col("has_table"), F.lit(False)), F.lit("full"))
              .when(F.col("has_row") | (F.size(F.col("granted_columns")) > 0), F.lit("partial"))
              .otherwise(F.lit("denied")))
    return j.select("database", F.col("catalog_name").alias("table_name"), "principal", access.alias("access"))


def column_readers(columns: DataFrame, grants: DataFrame, log: DataFrame, settings: DataFrame) -> DataFrame:
    """Add to columns of catalogued tables whether their table is ``open`` to everyone, and who was granted them.

    ``readers`` are the principals with a read grant on the table, on some of
    its rows or on the column itself, sorted; empty if there are none.
    """
    key = [F.lower("database").alias("_db"), F.lower("table_name").alias("_table")]
    closed = closed_tables(log, settings).select(*key).distinct().withColumn("_closed", F.lit(True))
    read = grants.filter(F.col("permission").isin(*READ_PERMISSIONS)).select(
        *key, "principal", F.when(F.col("scope") == "column", F.lower("item")).alias("only"))
    named = columns.withColumns({"_db": F.lower("database"), "_table": F.lower("table_name")})
    granted = F.col("only").isNull() | (F.col("only") == F.lower("column_name"))
    return (named.join(read, ["_db", "_table"], "left").groupBy(*columns.columns, "_db", "_table")
            .agg(F.array_sort(F.collect_set(F.when(granted, F.col("principal")))).alias("readers"))
            .join(closed, ["_db", "_table"], "left")
            .select(*columns.columns, F.col("_closed").isNull().alias("open"), "readers"))


def catalog_columns(catalog_tables: DataFrame) -> DataFrame:
    """(database, table_name, column_name, data_type) from the catalog's column lists."""
    cols = F.from_json("columns", "array<struct<name:string,type:string>>")
    return catalog_tables.select("database", "table_name", F.explode(cols).alias("c")).select(
        "database", "table_name", F.lower("c.name").alias("column_name"), F.col("c.type").alias("data_type"))


def column_visibility_matrix(catalog_tables: DataFrame, log: DataFrame, grants: DataFrame,
                             settings: DataFrame) -> DataFrame:
    """Per catalogued column and principal able to read it: all rows or only some."""
    cols = catalog_columns(catalog_tables).select(
        "database", F.col("table_name").alias("catalog_name"), F.lower("table_name").alias("table_name"),
        "column_name").distinct()
    closed = closed_tables(log, settings).withColumn("closed", F.lit(True))
    pairs = _with_principals(cols, log)
    j = (pairs.join(closed, ["database", "table_name"], "left")
         .join(_read_grant_summary(grants), ["database", "table_name", "principal"], "left"))
    all_rows = (F.col("closed").isNull() | F.coalesce(F.col("has_table"), F.lit(False))
                | F.coalesce(F.array_contains(F.col("granted_columns"), F.col("column_name")), F.lit(False)))
    vis = F.when(all_rows, F.lit("all_rows")).when(F.coalesce(F.col("has_row"), F.lit(False)), F.lit("some_rows"))
    return (j.select("database", F.col("catalog_name").alias("table_name"), "column_name", "principal",
                     vis.alias("visibility"))
            .filter(F.col("visibility").isNotNull()))


# ---------------------------------------------------------------------------
# Enforcement
# ---------------------------------------------------------------------------

def _sample_row(df: DataFrame) -> DataFrame:
    """One row of the table's types: a letter for text, 1 for numbers, today for dates."""
    def value(kind: str) -> Column:
        if kind == "string":
            return F.lit("x")
        if kind == "date" or kind.startswith("timestamp"):
            return F.current_date().cast(kind)
        is_number = kind in ("tinyint", "smallint", "int", "bigint", "float", "double", "boolean") or kind.startswith("decimal")
        return F.lit(1 if is_number else None).cast(kind)
    return df.sparkSession.range(1).select(*[value(kind).alias(name) for name, kind in df.dtypes])


def _predicate_or_false(df: DataFrame, predicate: str) -> Column:
    """The predicate as a column over ``df``; false where it is null, and everywhere if it cannot be evaluated.

    Tenants write predicates. Any SQL condition on the row's own columns is
    taken; one with a subquery, an aggregate or an unknown name is false. It is
    first tried on a made-up row, which finds conditions that fail on every row.
    """
    try:
        with null_on_error(df.sparkSession):
            sample = _sample_row(df).filter(predicate)
            if not is_row_condition(sample):
                return F.lit(False)
            sample.collect()
    except PySparkException:
        return F.lit(False)
    return F.coalesce(F.expr(predicate).cast("boolean"), F.lit(False))


class CellPolicy:
    """A principal's visibility of the cells of one table.

    Built from that principal's grant rows on the table (a handful of rows,
    read on the driver); the masks it produces are plain column expressions.
    Build DataFrames from ``visible`` inside ``null_on_error``, as ``masked`` does,
    so that a predicate that fails on some row hides the row instead of failing the query.
    """

    def __init__(self, df: DataFrame, grants: list):
        self.columns = df.columns
        self.table = any(g["scope"] == "table" for g in grants)
        self.granted = {g["item"] for g in grants if g["scope"] == "column"}
        preds = [_predicate_or_false(df, g["item"]) for g in grants if g["scope"] == "row"]
        self.row = F.lit(False)
        for p in preds:
            self.row = self.row | p
        self.any_grant = bool(grants)

    def visible(self, column: str) -> Column:
        if self.table or column.lower() in self.granted:
            return F.lit(True)
        return self.row

    def masked(self, df: DataFrame, alias: str) -> DataFrame:
        """Every column replaced by its value where visible, else null; rows with nothing visible dropped.

        The result is aliased, so a later filter cannot resolve a hidden column
        of the underlying table.
        """
        with null_on_error(df.sparkSession):
            return df.filter(self.any_visible()).select(*self.cells()).alias(alias)

    def cells(self) -> list[Column]:
        """Every column where it is visible, else null."""
        return [F.when(self.visible(c), F.col(f"`{c}`")).alias(c) for c in self.columns]

    def any_visible(self) -> Column:
        """Whether the row has a visible cell."""
        return F.lit(False) if not self.columns else reduce(Column.__or__, map(self.visible, self.columns))


def principal_grants(grants: DataFrame, table_name: str, principal: str) -> list:
    """The read grants of one principal on one table, any database (a small list)."""
    rows = (grants.filter((F.col("table_name") == table_name.lower()) & (F.col("principal") == principal)
                          & F.col("permission").isin(*READ_PERMISSIONS))
            .select("scope", "item").distinct().collect())
    return [r.asDict() for r in rows]


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Tasks that write to one partition folder only do so without sorting their rows by folder first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def export_table(df: DataFrame, policies: dict[str, CellPolicy], path: str) -> DataFrame:
    """Write what each principal may see of a table below ``path``, a folder per principal; return a summary of each.

    Each principal's files are written straight from the table, so nothing is
    sorted or kept on disk besides the exports. ``rows`` and ``filled`` (cells
    that are not null) are counted in the written files; ``columns`` are those
    visible in some row.
    """
    spark = df.sparkSession
    schema = T.StructType([*df.schema.fields, T.StructField("_principal", T.StringType())])
    names = list(policies)
    with null_on_error(spark), unsorted_partitions(spark):
        for name, policy in policies.items():
            seen = df.filter(policy.any_visible()).select(*policy.cells(), F.lit(name).alias("_principal"))
            seen.write.mode("append").option("compression", "zstd").partitionBy("_principal").parquet(path)
        matched = df.agg(*[F.coalesce(F.bool_or(policies[name].row), F.lit(False)) for name in names]).first()
    filled = reduce(Column.__add__, [F.col(f"`{c}`").isNotNull().cast("bigint") for c in df.columns])
    written = spark.read.schema(schema).parquet(path).groupBy(F.col("_principal").alias("principal")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(filled).alias("filled"))
    visible = [(name, [c for c in df.columns if any_row or policies[name].table or c.lower() in policies[name].granted])
               for name, any_row in zip(names, matched)]
    columns = spark.createDataFrame(visible, "principal string, columns array<string>")
    return columns.join(written, "principal", "left").select(
        "principal", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.when(F.col("rows") > 0, F.col("columns")).otherwise(F.array().cast("array<string>")).alias("columns"),
        F.coalesce("filled", F.lit(0)).alias("filled"))


def reference_errors(log: DataFrame, settings: DataFrame, catalog_tables: DataFrame,
                     shared_columns: DataFrame) -> DataFrame:
    """Statements naming tables or columns that do not exist, one row per problem.

    A table is known when the catalog holds it in the file's database or it is
    a shared table (``shared_columns``: table_name, column_name); its columns
    are the union of both. Names compare lower-cased.
    """
    st = (log.filter(F.col("error").isNull() & F.col("verb").isin("GRANT", "REVOKE"))
          .join(settings.select("bucket", "database"), "bucket", "left"))
    catalog = catalog_columns(catalog_tables).select(
        "database", F.lower("table_name").alias("table_name"), "column_name")
    known_tables = (catalog.select("database", "table_name").distinct().withColumn("_db_table", F.lit(True)))
    shared_tables = shared_columns.select("table_name").distinct().withColumn("_shared", F.lit(True))
    checked = (st.join(known_tables, ["database", "table_name"], "left")
               .join(shared_tables, "table_name", "left")
               .withColumn("known", F.col("_db_table").isNotNull() | F.col("_shared").isNotNull()))
    head = ["bucket", "key", "modified_at", "line_no", "line", "table_name"]
    unknown_tables = checked.filter(~F.col("known")).select(
        *head, F.lit("unknown_table").alias("problem"), F.lit(None).cast("string").alias("item"))
    listed = (checked.filter(F.col("known") & (F.col("scope") == "column"))
              .select(*head, "database", F.explode(F.array_distinct("columns")).alias("item")))
    in_catalog = (catalog.select("database", "table_name", F.col("column_name").alias("item"))
                  .distinct().withColumn("_in_catalog", F.lit(True)))
    in_shared = (shared_columns.select("table_name", F.col("column_name").alias("item"))
                 .distinct().withColumn("_in_shared", F.lit(True)))
    unknown_columns = (listed.join(in_catalog, ["database", "table_name", "item"], "left")
                       .join(in_shared, ["table_name", "item"], "left")
                       .filter(F.col("_in_catalog").isNull() & F.col("_in_shared").isNull())
                       .select(*head, F.lit("unknown_column").alias("problem"), "item"))
    return unknown_tables.unionByName(unknown_columns)


def governed_sql(spark, grants: DataFrame, tables: dict, principal: str, sql: str) -> DataFrame:
    """Run ``sql`` over the principal's view of ``tables`` (name to a loader taking a session).

    The principal's grants on each table are read first (a short list each).
    Each table is then loaded in a new session, masked, and registered there as
    a temporary view, so the query sees only the cells the grants allow and
    none of the caller's own views. A table without a read grant shows no rows.
    Text that reads anything else, or is not a query, raises ``RefusedQuery``.
    """
    allowed = {name: principal_grants(grants, name, principal) for name in tables}
    session = spark.newSession()
    for name, load in tables.items():
        df = load(session)
        CellPolicy(df, allowed[name]).masked(df, name).createOrReplaceTempView(name)
    return checked_query(session, sql, set(tables))


def access_file_summary(log: DataFrame) -> DataFrame:
    """Per written version of an access file: lines, statements by verb, rejected lines, tables and principals."""
    verb = F.col("verb")
    return log.groupBy("bucket", "key", "modified_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(verb == "GRANT").alias("grants"),
        F.count_if(verb == "REVOKE").alias("revokes"),
        F.count_if(verb == "LIST").alias("lists"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.count_distinct("table_name").alias("tables"),
        F.count_distinct("principal").alias("principals"))

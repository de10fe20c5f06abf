"""Column profiles, sensitive-data labels and record validation.

Profiles are one aggregation over all columns at once (a single pass with
partial aggregation), unpivoted to one row per column afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Patterns of sensitive values, tested in this order against trimmed non-null values;
# the first label matching at least LABEL_SHARE of them wins.
IPV4_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
LABEL_PATTERNS = [
    ("email", r"^[^@\s]+@[^@\s]+\.[^@\s]+$"),
    ("ip_address", rf"^(?:{IPV4_OCTET}\.{IPV4_OCTET}\.{IPV4_OCTET}\.{IPV4_OCTET}"
                   r"|(?=.*:)[0-9A-Fa-f:]*(?:[0-9A-Fa-f]{1,4}:|:[0-9A-Fa-f]{1,4})[0-9A-Fa-f:]*)$"),
    ("phone", r"^(?=(?:\D*\d){7})(?=.*[^0-9])[0-9 +\-.()]+$"),
    ("url", r"^https?://[^\s/?#]+.*$"),
]
LABEL_SHARE = 0.8


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Values as comparable text: timestamps in UTC with microseconds, numbers in plain decimal."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.regexp_replace(F.regexp_replace(c.cast("decimal(38,12)").cast("string"), r"0+$", ""), r"\.$", "")
    return c.cast("string")


def profile_columns(df: DataFrame, exact: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row per column: rows, nulls, distinct count (exact or approximate), min and max as text.

    Strings compare in binary order, which is Spark's string order.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        distinct = F.count_distinct(c) if exact else F.approx_count_distinct(c, rsd)
        aggs += [F.count(c).alias(f"_n{i}"), distinct.alias(f"_d{i}"),
                 F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    dcol = "distinct_values" if exact else "approx_distinct"
    rows = [F.struct(F.lit(f.name).alias("column_name"),
                     F.col("_rows").alias("rows"),
                     (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
                     F.col(f"_d{i}").cast("bigint").alias(dcol),
                     as_text(F.col(f"_lo{i}"), f.dataType).alias("min_value"),
                     as_text(F.col(f"_hi{i}"), f.dataType).alias("max_value"))
            for i, f in enumerate(fields)]
    return one.select(F.inline(F.array(*rows)))


def label_columns(df: DataFrame, share: float = LABEL_SHARE) -> DataFrame:
    """Per column: the first sensitive-data label whose pattern matches ``share`` of trimmed values."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        v = F.trim(F.col(f"`{f.name}`").cast("string"))
        aggs.append(F.count(v).alias(f"_n{i}"))
        for j, (_, pattern) in enumerate(LABEL_PATTERNS):
            aggs.append(F.count_if(v.rlike(pattern)).alias(f"_m{i}_{j}"))
    one = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        label = F.lit(None).cast("string")
        for j, (name, _) in reversed(list(enumerate(LABEL_PATTERNS))):
            hit = (F.col(f"_n{i}") > 0) & (F.col(f"_m{i}_{j}") >= F.lit(share) * F.col(f"_n{i}"))
            label = F.when(hit, F.lit(name)).otherwise(label)
        rows.append(F.struct(F.lit(f.name).alias("column_name"), label.alias("label")))
    return one.select(F.inline(F.array(*rows)))


def label_values(values: DataFrame, keys: list[str], share: float = LABEL_SHARE) -> DataFrame:
    """The same labels for columns given as rows: ``keys`` name a column, ``value`` is one of its texts.

    Rows with ``nested`` true count as values that match no label. Columns without a label are left out.
    """
    text = F.trim("value")
    counts = values.groupBy(*keys).agg(F.count(text).alias("_n"), *[
        F.count_if(~F.col("nested") & text.rlike(pattern)).alias(f"_{name}") for name, pattern in LABEL_PATTERNS])
    labels = [F.when(F.col(f"_{name}") >= F.lit(share) * F.col("_n"), F.lit(name)) for name, _ in LABEL_PATTERNS]
    return counts.filter("_n > 0").select(*keys, F.coalesce(*labels).alias("label")).filter("label IS NOT NULL")


def profile_and_label(df: DataFrame) -> DataFrame:
    """Exact profile plus sensitive-data label for every column."""
    return profile_columns(df, exact=True).join(label_columns(df), "column_name").select(
        "column_name", "rows", "nulls", "distinct_values", "min_value", "max_value", "label")


def validate_schema(df: DataFrame, rules: list[dict]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected) by expected columns.

    Each rule names a column, its Spark ``type``, whether it is ``required`` and
    an optional ``pattern`` its trimmed text must match. A missing required
    value gives ``<column>:missing``; a present value failing the pattern or the
    cast gives ``<column>:invalid``. Valid rows are cast to their types;
    rejected rows keep their text and a sorted ``reasons`` list.
    """
    checks = []
    for r in rules:
        name = r["name"]
        text = F.trim(F.col(name).cast("string")) if name in df.columns else F.lit(None).cast("string")
        ok = text.try_cast(r["type"]).isNotNull()
        if r.get("pattern"):
            ok = ok & text.rlike(r["pattern"])
        if r.get("required"):
            checks.append(F.when(text.isNull(), F.lit(f"{name}:missing")))
        checks.append(F.when(text.isNotNull() & ~ok, F.lit(f"{name}:invalid")))
    checked = df.withColumn("reasons", F.array_sort(F.array_compact(F.array(*checks))))
    typed = [F.trim(F.col(r["name"]).cast("string")).try_cast(r["type"]).alias(r["name"])
             for r in rules if r["name"] in df.columns]
    others = [c for c in df.columns if c not in {r["name"] for r in rules}]
    valid = checked.filter(F.size("reasons") == 0).select(*others, *typed)
    rejected = checked.filter(F.size("reasons") > 0)
    return valid, rejected

"""Resolve each bucket's tenant, account id, catalog database and replication target.

Inputs are the tenant lookup (acronym to account id; the row with the highest
line number wins), the naming defaults (the last ``gluedb`` row gives the
default database base name) and the per-bucket settings JSON, which may be
missing, truncated, or carry a database override and a replication target.

The result has one row per bucket, so it stays small however many objects land;
batch joins against it are left to adaptive execution, which broadcasts it once
its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quay.functions.keys import tenant_of

def _json_type(v, path: str):
    """Variant type name of the value at ``path`` (e.g. BOOLEAN, STRING, OBJECT<...>)."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def account_lookup(tenants: DataFrame) -> DataFrame:
    """acronym -> account_id of its last line."""
    return tenants.groupBy("acronym").agg(F.max_by("account_id", "line_no").alias("lookup_account_id"))


def default_database_base(naming_defaults: DataFrame):
    """Scalar column: acronym of the last ``gluedb`` naming default."""
    return (naming_defaults.filter(F.col("code") == "gluedb")
            .agg(F.max_by("acronym", "line_no")).scalar())


def parsed_configs(tenant_configs: DataFrame) -> DataFrame:
    """Per bucket: settings fields, taken only from bodies that parse as a JSON object."""
    v = F.try_parse_json("body")
    cfg = tenant_configs.select("bucket", v.alias("v"))
    cfg = cfg.filter(F.col("v").isNotNull() & F.schema_of_variant("v").startswith("OBJECT"))
    v = F.col("v")
    glue_is_str = _json_type(v, "$.glue_database") == "STRING"
    glue = F.when(glue_is_str, F.variant_get(v, "$.glue_database", "string"))
    replicate = (_json_type(v, "$.replicate") == "BOOLEAN") & F.coalesce(
        F.variant_get(v, "$.replicate", "boolean"), F.lit(False))
    return cfg.select(
        "bucket",
        F.nullif(glue, F.lit("")).alias("glue_database"),
        F.coalesce(replicate, F.lit(False)).alias("replicate"),
        F.try_variant_get(v, "$.repl_db_info.db_name", "string").alias("repl_db"),
        F.try_variant_get(v, "$.repl_db_info.db_schema", "string").alias("repl_schema"),
        F.try_variant_get(v, "$.account_id", "string").alias("config_account_id"),
        (_json_type(v, "$.account_id") == "STRING").alias("account_id_is_string"),
    )


def resolve_bucket_settings(buckets: DataFrame, tenants: DataFrame, naming_defaults: DataFrame,
                            tenant_configs: DataFrame) -> DataFrame:
    """One row per distinct bucket of ``buckets`` (a DataFrame with a ``bucket`` column)."""
    b = buckets.select("bucket").distinct().withColumn("tenant", tenant_of("bucket"))
    lookup = account_lookup(tenants)
    cfg = parsed_configs(tenant_configs)
    base = default_database_base(naming_defaults)
    j = (b.join(lookup, b.tenant == lookup.acronym, "left")
         .join(cfg, "bucket", "left"))
    tenant = F.col("tenant")
    replicate = F.coalesce(F.col("replicate"), F.lit(False))
    database = F.when(tenant.isNotNull(), F.concat(
        F.coalesce(F.col("glue_database"), base), F.lit("_"),
        F.translate(tenant, "-_", ""), F.lit("_raw")))
    target_db = F.when(replicate, F.col("repl_db"))
    target_schema = F.when(replicate, F.col("repl_schema"))
    error = (F.when(tenant.isNull(), F.lit("bucket name has no tenant"))
             .when(replicate & (target_db.isNull() | target_schema.isNull()),
                   F.lit("replicate is set without a complete target")))
    return j.select(
        "bucket", "tenant",
        F.coalesce(F.col("lookup_account_id"), F.lit("")).alias("account_id"),
        database.alias("database"),
        replicate.alias("replicate"),
        target_db.alias("target_db"),
        target_schema.alias("target_schema"),
        error.alias("error"))


def settings_for_listing(landed_objects: DataFrame, tenants: DataFrame, naming_defaults: DataFrame,
                         tenant_configs: DataFrame) -> DataFrame:
    """Settings for every bucket seen in the listing or in the settings files."""
    buckets = landed_objects.select("bucket").union(tenant_configs.select("bucket"))
    return resolve_bucket_settings(buckets, tenants, naming_defaults, tenant_configs)


def account_id_mismatches(tenants: DataFrame, tenant_configs: DataFrame) -> DataFrame:
    """Buckets whose settings file names a different account id than the tenant lookup."""
    cfg = parsed_configs(tenant_configs).filter(F.col("account_id_is_string"))
    cfg = cfg.withColumn("tenant", tenant_of("bucket")).filter(F.col("tenant").isNotNull())
    lookup = account_lookup(tenants)
    j = cfg.join(lookup, cfg.tenant == lookup.acronym, "left")
    lookup_id = F.coalesce(F.col("lookup_account_id"), F.lit(""))
    return (j.filter(F.col("config_account_id") != lookup_id)
            .select("bucket", "tenant", F.col("config_account_id"), lookup_id.alias("lookup_account_id")))


def attach_settings(df: DataFrame, tenants: DataFrame, naming_defaults: DataFrame,
                    tenant_configs: DataFrame) -> DataFrame:
    """Add tenant, account_id and database to rows with a ``bucket`` column; works on streams.

    The tenant lookup and settings are small static tables, broadcast so that
    rows of a large bucket stay spread over the tasks; the default base name is
    one value read once.
    """
    base_row = (naming_defaults.filter(F.col("code") == "gluedb")
                .agg(F.max_by("acronym", "line_no").alias("base")).first())
    base = F.lit(base_row["base"] if base_row else None).cast("string")
    lookup = account_lookup(tenants)
    cfg = parsed_configs(tenant_configs).select(F.col("bucket").alias("_cfg_bucket"), "glue_database")
    tenant = tenant_of("bucket")
    j = (df.withColumn("tenant", tenant)
         .join(F.broadcast(lookup), F.col("tenant") == lookup.acronym, "left")
         .join(F.broadcast(cfg), F.col("bucket") == F.col("_cfg_bucket"), "left"))
    database = F.when(F.col("tenant").isNotNull(), F.concat(
        F.coalesce(F.col("glue_database"), base), F.lit("_"), F.translate("tenant", "-_", ""), F.lit("_raw")))
    return j.withColumns({"account_id": F.coalesce(F.col("lookup_account_id"), F.lit("")),
                          "database": database}).drop("acronym", "lookup_account_id", "_cfg_bucket",
                                                      "glue_database")

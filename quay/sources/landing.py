"""The landing zone's raw tables, stored as Parquet in one folder.

``landed_objects``   bucket listing, one row per listed object (repeats possible)
``notices``          object-created queue messages, with redeliveries
``handler_runs``     log of handler attempts per object and stage
``file_bodies``      landed files with their bytes
``control_files``    access-control and cleanup files, one row per written version
``tenants``          tenant lookup (acronym to account id, last line wins)
``naming_defaults``  naming defaults (code ``gluedb`` gives the database base name)
``tenant_configs``   per-bucket settings JSON
``catalog_tables``   catalog tables before the run
``catalog_partitions`` catalog partitions before the run
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quay.session import use_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet folder ``root``.

    Timestamps are UTC instants and every day, hour and window the jobs
    derive is a UTC one, so the session computes in UTC.
    """
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_objects(landed_objects: DataFrame) -> DataFrame:
    """One row per (bucket, key) of a listing; repeated listing rows are copies."""
    return landed_objects.dropDuplicates(["bucket", "key"])

"""Listing a lake folder in full, and what later catalog jobs see after a replay."""

from __future__ import annotations

import pytest

from quay.plans.catalog import add_table_partitions, replay_catalog


def test_later_jobs_start_from_the_replayed_catalog(spark, small, tmp_path):
    state = f"{tmp_path}/catalog"
    first = {(r.database, r.table_name): r for r in replay_catalog(spark, small, state).collect()}
    gone = {table for table, r in first.items() if not r.registered}
    assert gone and any(r.registered and r.purged_at for r in first.values())
    tables = spark.read.parquet(f"{state}/tables/run=1")
    assert {(r.database, r.table_name) for r in tables.collect()} == set(first) - gone
    partitions = {(r.database, r.table_name) for r in spark.read.parquet(f"{state}/partitions/run=1").collect()}
    assert partitions and not partitions & gone
    assert not {(r.database, r.table_name) for r in add_table_partitions(spark, small, state).filter("registered").collect()} & gone

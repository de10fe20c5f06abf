"""Inputs that once lost rows: tables as folders, older files arriving second, long fields, odd bytes, deep objects."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quay.operators.grants import CellPolicy, grant_log
from quay.operators.lineage import connected_labels
from quay.sources.xmldoc import to_json_document

NOW = datetime(2024, 5, 1)
FILE = "bucket string, key string, modified_at timestamp, content binary"


def test_xml_keeps_text_beside_a_child_named_text():
    assert json.loads(to_json_document(b"<s><text>kept?</text> tail</s>")) == {"s": {"text": ["kept?", "tail"]}}


def test_lineage_of_a_long_chain(spark):
    nodes = spark.range(300).select(F.format_string("%04d", "id").alias("node"))
    edges = spark.range(299).select(F.format_string("%04d", "id").alias("a"), F.format_string("%04d", F.col("id") + 1).alias("b"))
    assert {r.label for r in connected_labels(nodes, edges).collect()} == {"0000"}


def test_repeated_control_file_rows_count_once(spark):
    row = ("b", "s/.config/access-config.txt", NOW, "GRANT SELECT ON orders TO ana\n")
    assert grant_log(spark.createDataFrame([row, row], "bucket string, key string, modified_at timestamp, body string")).count() == 1


@pytest.mark.parametrize("predicate, seen", [("n > 1", 1), ("n = 'abc'", 0), ("t > 5", 0), ("sum(n) > 1", 0), ("java_method('java.lang.System', 'nanoTime') > '0'", 0),
                                             ("missing = 1", 0), ("lower(t) = 'b' and n in (1, 2)", 1), ("n / 0 > 1", 0), ("n in (select 2)", 0), ("d >= date '2024-01-02'", 1)])
def test_row_grants_never_fail_the_reader(spark, predicate, seen):
    df = spark.createDataFrame([(1, "a", "2024-01-01"), (2, "B", "2024-01-02")], "n int, t string, d string").withColumn("d", F.col("d").cast("date"))
    assert CellPolicy(df, [{"scope": "row", "item": predicate}]).masked(df, "v").count() == seen

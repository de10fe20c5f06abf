"""Line handling for small text files stored in a table (control files, settings).

A body is split on LF; a trailing CR and a leading byte-order mark are removed
and the line is trimmed of white space. Lines are numbered from 1 before blank
ones are skipped, so numbers match the file as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BOM = "﻿"


def clean_line(line):
    """Drop a leading BOM and trailing CR, then trim white space at both ends."""
    no_bom = F.regexp_replace(line, "^" + BOM, "")
    return F.regexp_replace(no_bom, r"(?U)^\s+|\s+$", "")


def numbered_lines(files: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per non-blank line: the file's columns but its body, plus ``line_no`` and ``line``."""
    exploded = files.select("*", F.posexplode(F.split(F.col(body_col), "\n", -1)).alias("pos", "raw"))
    out = exploded.select(*[c for c in files.columns if c != body_col], (F.col("pos") + 1).cast("int").alias("line_no"),
                          clean_line(F.col("raw")).alias("line"))
    return out.filter(F.col("line") != "")


def file_versions(files: DataFrame) -> DataFrame:
    """Distinct written versions of small files, numbered per (bucket, key) by time and then body.

    The number stands for the body wherever lines are ordered, so the text
    itself need not travel with every line.
    """
    written = files.select("bucket", "key", "modified_at", "body").distinct()
    order = Window.partitionBy("bucket", "key").orderBy("modified_at", "body")
    return written.withColumn("version", F.row_number().over(order))


def version_changes(versions: DataFrame) -> DataFrame:
    """Per numbered version of a file: its non-blank lines counted, and the texts added and removed since the one before."""
    lines = F.filter(F.transform(F.split("body", "\n", -1), clean_line), lambda line: line != "")
    held = F.coalesce(lines, F.array().cast("array<string>"))
    order = Window.partitionBy("bucket", "key").orderBy("version")
    both = versions.withColumn("held", held).withColumn("before", F.lag("held").over(order))
    before = F.coalesce("before", F.array().cast("array<string>"))
    added, removed = F.array_sort(F.array_except("held", before)), F.array_sort(F.array_except(before, "held"))
    moved = F.col("before").isNotNull() & (F.size(added) == 0) & (F.size(removed) == 0) & (F.col("held") != before)
    return both.select("bucket", "key", "version", "modified_at", F.size("held").cast("bigint").alias("lines"),
                       added.alias("added"), removed.alias("removed"), moved.alias("reordered"))

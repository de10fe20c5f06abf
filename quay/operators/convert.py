"""Convert landed workbooks and XML documents, and archive their originals.

Each task decodes its files, writes the converted file beside the original
(``output_key``: the last extension replaced) and a copy of the original at
its ``archive_key`` (the domain segment suffixed with ``-gen-raw``), then
reports one outcome row per file. Writes go straight to the lake root through
``pyarrow.fs`` (local folders or object stores alike) and are deterministic,
so a retried task or a second run rewrites the same bytes. Files that fail to
decode are reported and nothing is written for them.

Originals are copied, not deleted: removing landed files is left to the
lake's retention rules, so a run never deletes data it did not create.
"""

from __future__ import annotations

import csv
import io

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quay.functions import keys as K
from quay.operators.classify import classify_objects
from quay.operators.compact import read_bodies
from quay.sources.lake import filesystem_of
from quay.sources.workbook import sheet_rows
from quay.sources.xmldoc import to_json_document

UNSUPPORTED = "unsupported format"

OUTCOME_SCHEMA = T.StructType([
    T.StructField("bucket", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("output_key", T.StringType()), T.StructField("archive_key", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("columns", T.ArrayType(T.StringType())), T.StructField("document", T.StringType()),
    T.StructField("error", T.StringType()),
])
_ARROW = pa.schema([("bucket", pa.string()), ("key", pa.string()), ("output_key", pa.string()),
                    ("archive_key", pa.string()), ("status", pa.string()), ("rows", pa.int64()),
                    ("columns", pa.list_(pa.string())), ("document", pa.string()), ("error", pa.string())])


def _cell_text(kind: str, value: str | None) -> str:
    if value is None:
        return ""
    if kind == "b":
        return "true" if value == "1" else "false"
    return value


def render_delimited(rows) -> tuple[bytes, int, list[str]]:
    """Pipe-delimited text of sheet rows with the first row as header; (bytes, data rows, header)."""
    if not rows:
        return b"", 0, []
    header_cells = {c: _cell_text(t, v) for c, t, v in rows[0][1]}
    width = (max(header_cells) + 1) if header_cells else 0
    header = [header_cells.get(i, "") for i in range(width)]
    buf = io.StringIO()
    w = csv.writer(buf, delimiter="|", quotechar='"', doublequote=True, quoting=csv.QUOTE_MINIMAL,
                   lineterminator="\n")
    w.writerow(header)
    for _, cells in rows[1:]:
        by_col = {c: _cell_text(t, v) for c, t, v in cells}
        w.writerow([by_col.get(i, "") for i in range(width)])
    return buf.getvalue().encode("utf-8"), len(rows) - 1, header


def _put(fs, path: str, data: bytes) -> None:
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    with fs.open_output_stream(path) as f:
        f.write(data)


def _convert(batches, lake_root: str, kind: str):
    fs, base = filesystem_of(lake_root)
    for batch in batches:
        out = {n: [] for n in _ARROW.names}
        cols = {n: batch.column(n).to_pylist() for n in ("bucket", "key", "output_key", "archive_key",
                                                         "extension", "content")}
        for i, content in enumerate(cols["content"]):
            bucket, key = cols["bucket"][i], cols["key"][i]
            rows = header = document = None
            status, error = "converted", None
            try:
                if kind == "excel":
                    if cols["extension"][i] != "xlsx":
                        raise ValueError(UNSUPPORTED)
                    payload, rows, header = render_delimited(sheet_rows(content or b""))
                else:
                    document = to_json_document(content or b"")
                    payload = (document + "\n").encode("utf-8")
                _put(fs, f"{base}/{bucket}/{cols['output_key'][i]}", payload)
                _put(fs, f"{base}/{bucket}/{cols['archive_key'][i]}", content or b"")
            except Exception as exc:
                status, rows, header, document = "failed", None, None, None
                error = UNSUPPORTED if str(exc) == UNSUPPORTED else f"{type(exc).__name__}: {exc}"
            for name, value in (("bucket", bucket), ("key", key), ("output_key", cols["output_key"][i]),
                                ("archive_key", cols["archive_key"][i]), ("status", status), ("rows", rows),
                                ("columns", header), ("document", document), ("error", error)):
                out[name].append(value)
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW)


def conversion_inputs(file_bodies: DataFrame, converter: str) -> DataFrame:
    """Files routed to ``converter`` with their output and archive keys."""
    c = classify_objects(file_bodies)
    if converter == "xml":
        c = c.filter(F.col("extension") == "xml")
    else:
        c = c.filter(F.col("converter") == converter)
    new_ext = "csv" if converter == "excel" else "json"
    return c.select("bucket", "key", K.replace_extension("key", new_ext).alias("output_key"),
                    K.archive_key_of("key").alias("archive_key"), "extension", "content")


def convert_files(file_bodies: DataFrame, lake_root: str, converter: str) -> DataFrame:
    """Convert every file routed to ``converter`` ('excel' or 'xml') under ``lake_root``; one outcome per file."""
    inputs = conversion_inputs(file_bodies, converter)
    return inputs.mapInArrow(lambda it: _convert(it, lake_root, converter), OUTCOME_SCHEMA)


def converted_arrivals(file_bodies: DataFrame, lake_root: str, outcomes: str) -> DataFrame:
    """Convert every workbook and document under ``lake_root``; return the written files as newly landed ones.

    An arrival has its original's bucket and time. Where originals give the
    same key, the latest counts, and is written again after the others.
    ``outcomes`` is a folder for what became of each original.
    """
    spark, original = file_bodies.sparkSession, ["bucket", "key"]
    for converter in ("excel", "xml"):
        convert_files(file_bodies, lake_root, converter).write.parquet(f"{outcomes}/converter={converter}")
    done = spark.read.schema(OUTCOME_SCHEMA).parquet(outcomes).filter("status = 'converted'").select(*original, "output_key")
    times = done.join(file_bodies.select(*original, "modified_at").distinct(), original)
    arrivals = times.groupBy("bucket", "output_key").agg(F.max(F.struct("modified_at", "key")).alias("last"), F.count(F.lit(1)).alias("n"))
    contested = file_bodies.join(arrivals.filter("n > 1").select("bucket", "last.key"), original, "left_semi")
    for converter in ("excel", "xml"):
        convert_files(contested, lake_root, converter).write.parquet(f"{outcomes}-again/converter={converter}")
    written = arrivals.select("bucket", F.col("output_key").alias("key"), "last.modified_at",
                              F.when(F.col("output_key").endswith(".csv"), "|").alias("delimiter"))
    return read_bodies(written, lake_root)

"""Excel workbooks (.xlsx) stored as bytes in a table, decoded on the executors.

An .xlsx file is a zip of XML parts. The first sheet (in workbook order) is
read with ``zipfile`` and ``xml.etree`` inside ``mapInArrow``; each sheet row
becomes one output row of cells (column index, cell type, raw value), with
shared and inline strings resolved. Typing and header matching happen in
Spark. Legacy binary .xls files are not workbooks in this sense and fail.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CELL = T.StructType([T.StructField("col", T.IntegerType()), T.StructField("type", T.StringType()),
                     T.StructField("value", T.StringType())])
ROW_SCHEMA = T.StructType([
    T.StructField("bucket", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()), T.StructField("cells", T.ArrayType(CELL)),
    T.StructField("error", T.StringType()),
])
_ARROW_CELL = pa.struct([("col", pa.int32()), ("type", pa.string()), ("value", pa.string())])
_ARROW_SCHEMA = pa.schema([("bucket", pa.string()), ("key", pa.string()), ("sheet_row", pa.int32()),
                           ("cells", pa.list_(_ARROW_CELL)), ("error", pa.string())])

_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"^([A-Z]+)")


def _column_index(ref: str | None, fallback: int) -> int:
    m = _CELL_REF.match(ref or "")
    if not m:
        return fallback
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text of <t> elements below a string item (plain or rich text runs)."""
    return "".join(t.text or "" for t in node.iter() if t.tag.endswith("}t") or t.tag == "t")


def first_sheet_path(z: zipfile.ZipFile) -> str:
    """Zip path of the first sheet in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = next(s for s in wb.iter() if s.tag.endswith("}sheet") or s.tag == "sheet")
    rid = sheet.get(_REL_NS)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels if r.get("Id") == rid)
    target = target.lstrip("/")
    return target if target.startswith("xl/") else "xl/" + target


def sheet_rows(content: bytes) -> list[tuple[int, list[tuple[int, str, str | None]]]]:
    """(row number, [(column index, cell type, value)]) for every row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst if si.tag.endswith("}si") or si.tag == "si"]
        sheet = ET.fromstring(z.read(first_sheet_path(z)))
    rows = []
    for n, row in enumerate((r for r in sheet.iter() if r.tag.endswith("}row") or r.tag == "row"), start=1):
        cells = []
        for i, c in enumerate(x for x in row if x.tag.endswith("}c") or x.tag == "c"):
            kind = c.get("t", "n")
            v = next((x.text for x in c if x.tag.endswith("}v") or x.tag == "v"), None)
            if kind == "s" and v is not None:
                value, kind = shared[int(v)], "str"
            elif kind == "inlineStr":
                is_node = next((x for x in c if x.tag.endswith("}is") or x.tag == "is"), None)
                value, kind = (_text_of(is_node) if is_node is not None else None), "str"
            else:
                value = v
            cells.append((_column_index(c.get("r"), i), kind, value))
        rows.append((int(row.get("r", n)), cells))
    return rows


def _decode_batches(batches):
    for batch in batches:
        buckets = batch.column("bucket").to_pylist()
        keys = batch.column("key").to_pylist()
        out = {n: [] for n in _ARROW_SCHEMA.names}
        for bucket, key, content in zip(buckets, keys, batch.column("content").to_pylist()):
            try:
                rows = sheet_rows(content or b"")
            except Exception as exc:
                for name, value in (("bucket", bucket), ("key", key), ("sheet_row", None), ("cells", None),
                                    ("error", f"{type(exc).__name__}: {exc}")):
                    out[name].append(value)
                continue
            for r, cells in rows:
                out["bucket"].append(bucket)
                out["key"].append(key)
                out["sheet_row"].append(r)
                out["cells"].append([{"col": c, "type": t, "value": v} for c, t, v in cells])
                out["error"].append(None)
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)


def workbook_rows(files: DataFrame) -> DataFrame:
    """Sheet rows of each workbook (bucket, key, content); unreadable files give one row with ``error``."""
    return files.select("bucket", "key", "content").mapInArrow(_decode_batches, ROW_SCHEMA)

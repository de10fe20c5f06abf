"""File formats: CSV bodies, XML documents, workbooks, JSON field census, replication round trip."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import re
import tempfile
import zipfile

from pyspark.sql import functions as F
from quay.operators.convert import convert_files
from quay.sources.landing import read_table
from quay.sources.workbook import workbook_rows
from quay.sources.xmldoc import to_json_document

T0 = dt.datetime(2024, 1, 1)


def bodies(spark, files):
    rows = [("b-s3-x-raw", k, T0 + dt.timedelta(hours=i), c) for i, (k, c) in enumerate(files)]
    return spark.createDataFrame(rows, "bucket string, key string, modified_at timestamp, content binary")


def test_xml_document_mapping():
    doc = b"""<order id="007" xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance">
  <contact xsi:type="email">a@example.com</contact>
  <item>1</item><item>2</item>
  <note/>
</order>"""
    assert json.loads(to_json_document(doc)) == {"order": {
        "id": "007", "xmlns_xsi": "http://www.w3.org/2001/XMLSchema-instance",
        "contact": {"xsi_type": "email", "text": "a@example.com"}, "item": ["1", "2"], "note": None}}
    assert json.loads(to_json_document(b'<a n="1"><n>2</n>x<b/>y</a>')) == {
        "a": {"n_attr": "1", "n": "2", "b": None, "text": "xy"}}


def make_xlsx(rows, truncated=False) -> bytes:
    """A minimal workbook: shared and inline strings, numbers, booleans, a missing cell, a second sheet."""
    shared = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, bool):
            return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        if v.startswith("inline:"):
            return f'<c r="{ref}" t="inlineStr"><is><t>{v[7:]}</t></is></c>'
        shared.append(v)
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
    body = "".join(f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r))
                   + "</row>" for i, r in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sst = "".join(f"<si><t>{s.replace('&', '&amp;').replace('<', '&lt;')}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="Data" sheetId="1" r:id="rId1"/>'
                                      f'<sheet name="Other" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>9</v></c>'
                                               f"</row></sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    data = buf.getvalue()
    return data[: len(data) // 2] if truncated else data


def test_workbook_conversion_round_trip(spark):
    # Workbook contents are made up for the test.
    rows = [["id", "name", "balance", "joined", "active"],
            [1, "Ann | \"A\"", 10.5, 45000, True],
            [2, "inline:Bö\nb", None, 45001, False]]
    files = bodies(spark, [("s/d/a.xlsx", make_xlsx(rows)), ("s/d/b.xlsx", make_xlsx(rows, truncated=True)),
                           ("s/d/c.xls", b"\xd0\xcf\x11\xe0legacy")])
    decoded = workbook_rows(files).filter(F.col("key") == "s/d/a.xlsx").orderBy("sheet_row").collect()
    assert [c["value"] for c in decoded[2]["cells"]][:2] == ["2", "Bö\nb"]
    lake = tempfile.mkdtemp(prefix="lake-")
    out = {r["key"]: r for r in convert_files(files, lake, "excel").collect()}
    assert out["s/d/a.xlsx"]["status"] == "converted" and out["s/d/a.xlsx"]["rows"] == 2
    assert out["s/d/a.xlsx"]["columns"] == rows[0]
    assert out["s/d/b.xlsx"]["status"] == "failed" and out["s/d/b.xlsx"]["rows"] is None
    assert out["s/d/c.xls"]["error"] == "unsupported format"
    with open(os.path.join(lake, "b-s3-x-raw", "s/d/a.csv"), encoding="utf-8") as f:
        text = f.read()
    assert text == 'id|name|balance|joined|active\n1|"Ann | ""A"""|10.5|45000|true\n2|"Bö\nb"||45001|false\n'
    assert os.path.exists(os.path.join(lake, "b-s3-x-raw", "s/d-gen-raw/a.xlsx"))
    assert not os.path.exists(os.path.join(lake, "b-s3-x-raw", "s/d-gen-raw/b.xlsx"))
    again = {r["key"]: r["status"] for r in convert_files(files, lake, "excel").collect()}
    assert again == {k: r["status"] for k, r in out.items()}


def test_xml_conversion_round_trip_on_landed_files(spark, small):
    bodies = read_table(spark, small, "file_bodies")
    lake = tempfile.mkdtemp(prefix="lake-")
    outcomes = convert_files(bodies, lake, "xml").collect()
    originals = {(r["bucket"], r["key"]): bytes(r["content"]) for r in bodies.collect()}
    assert outcomes and any(r["status"] == "converted" for r in outcomes)
    for r in outcomes:
        written = os.path.join(lake, r["bucket"], r["output_key"])
        archived = os.path.join(lake, r["bucket"], r["archive_key"])
        if r["status"] == "converted":
            with open(written, encoding="utf-8") as f:
                lines = f.read().splitlines()
            assert len(lines) == 1 and json.loads(lines[0]) == json.loads(r["document"])
            with open(archived, "rb") as f:
                assert f.read() == originals[(r["bucket"], r["key"])]
        else:
            assert r["error"] and not os.path.exists(written) and not os.path.exists(archived)


def test_workbook_conversion_round_trip_on_landed_files(spark, small):
    lake = tempfile.mkdtemp(prefix="lake-")
    outcomes = convert_files(read_table(spark, small, "file_bodies"), lake, "excel").collect()
    converted = [r for r in outcomes if r["status"] == "converted"]
    assert converted
    for r in converted:
        with open(os.path.join(lake, r["bucket"], r["output_key"]), encoding="utf-8", newline="") as f:
            records = list(csv.reader(f, delimiter="|", quotechar='"'))
        assert records[0] == r["columns"] and len(records) - 1 == r["rows"]


def brute_force_schema(files):
    """Column order and narrowest type per CSV dataset, computed in plain Python."""
    out = {}
    for bucket, key, modified_at, content in sorted(files, key=lambda f: (f[2], f[1])):
        seg = key.split("/")
        ds = (bucket, seg[0], seg[1])
        text = content.decode("utf-8-sig")
        records = [r for r in csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL) if r]
        cols = out.setdefault(ds, {"order": [], "values": {}, "parts": []})
        header = records[0] if records else []
        for name in header:
            if name not in cols["order"]:
                cols["order"].append(name)
        for rec in records[1:]:
            for name, value in zip(header, rec):
                if value is not None:
                    cols["values"].setdefault(name, []).append(value.strip())
        for i, d in enumerate(seg[2:-1]):
            k = d.split("=", 1)[0] if "=" in d else f"partition_{i}"
            if k not in cols["parts"]:
                cols["parts"].append(k)
    result = set()
    for ds, cols in out.items():
        for pos, name in enumerate(cols["order"], start=1):
            vals = cols["values"].get(name, [])
            if vals and all(re.fullmatch(r"[+-]?\d+", v) for v in vals):
                t = "bigint"
            elif vals and all(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v) for v in vals):
                t = "double"
            elif vals and all(re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v) for v in vals):
                t = "timestamp"
            else:
                t = "string"
            result.add((*ds, pos, name, t, False))
        n = len(cols["order"])
        for j, name in enumerate([p for p in cols["parts"] if p not in cols["order"]], start=1):
            result.add((*ds, n + j, name, "string", True))
    return result


def python_reasons(row: dict) -> list:
    """The order-record rules, written independently in Python."""
    def text(c):
        v = row.get(c)
        return None if v is None else v.strip()
    reasons = []
    for c in ("order_id", "customer_id", "amount"):
        if text(c) is None:
            reasons.append(f"{c}:missing")
    if text("customer_id") is not None and not re.fullmatch(r"[+-]?\d+", text("customer_id")):
        reasons.append("customer_id:invalid")
    if text("amount") is not None and not re.fullmatch(r"[+-]?\d+(\.\d{1,2})?", text("amount")):
        reasons.append("amount:invalid")
    placed = text("placed_at")
    if placed is not None:
        try:
            ok = bool(re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", placed)) and bool(
                dt.datetime.strptime(placed, "%Y-%m-%d %H:%M:%S"))
        except ValueError:
            ok = False
        if not ok:
            reasons.append("placed_at:invalid")
    discount = text("discount")
    if discount is not None:
        ok = bool(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", discount)) and 0 <= float(discount) <= 1
        if not ok:
            reasons.append("discount:invalid")
    return sorted(reasons)

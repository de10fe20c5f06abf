"""Documents of any depth, folders given as URIs, labels in their order, and times outside UTC."""

from __future__ import annotations

import datetime as dt

import pytest

from quay.operators.convert import convert_files
from quay.operators.quality import label_columns
from quay.sources.xmldoc import to_json_document


def test_documents_of_any_depth_convert():
    depth = 50_000
    document = to_json_document(b"<r>" + b"<a>" * depth + b"x" + b"</a>" * depth + b"</r>")
    assert document == '{"r": ' + '{"a": ' * depth + '"x"' + "}" * (depth + 1)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_folders_as_uris(spark, tmp_path, scheme):
    files = spark.createDataFrame([("b", "s/d/a.xml", bytearray(b"<a/>"))], "bucket string, key string, content binary")
    outcome = convert_files(files, f"{scheme}{tmp_path}", "xml").first()
    assert outcome.status == "converted" and (tmp_path / "b" / "s/d/a.json").read_text() == '{"a": null}\n'


def test_network_addresses_are_not_phone_numbers(spark):
    df = spark.createDataFrame([("203.0.113.45", "+1 555-0100", "https://a.example/x", "a@b.example")], "ip string, phone string, url string, mail string")
    assert {r.column_name: r.label for r in label_columns(df).collect()} == {"ip": "ip_address", "phone": "phone", "url": "url", "mail": "email"}

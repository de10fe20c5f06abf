"""XML documents stored as bytes in a table, turned into one JSON object each on the executors.

Spark's XML reader needs one row tag per read and drops the root element, but
landed documents have different roots and the root name is part of the
result. Each document is therefore parsed with ``expat`` (names kept exactly
as written, prefixes included) inside ``mapInArrow`` and emitted as JSON text.

Mapping: the root name is the one key. An element with attributes or children
becomes an object of its attributes and children, plus its text, unless
empty, under ``text``; other elements become their text, or null when empty. An
element's text is its direct text pieces, joined and then trimmed. Repeated children become arrays in document
order. Prefixes ``xmlns:``, ``xsi:`` and ``sdtc:`` become ``xmlns_``, ``xsi_``
and ``sdtc_`` in names only; an attribute named like a child gets ``_attr``.
"""

from __future__ import annotations

import json
import xml.parsers.expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name prefixes rewritten in converted documents, old to new.
PREFIX_RENAMES = [("xmlns:", "xmlns_"), ("xsi:", "xsi_"), ("sdtc:", "sdtc_")]

DOC_SCHEMA = T.StructType([T.StructField("bucket", T.StringType()), T.StructField("key", T.StringType()),
                           T.StructField("document", T.StringType()), T.StructField("error", T.StringType())])
_ARROW_SCHEMA = pa.schema([("bucket", pa.string()), ("key", pa.string()), ("document", pa.string()),
                           ("error", pa.string())])


def clean_name(name: str) -> str:
    """Rewrite a known prefix (``xmlns:``, ``xsi:``, ``sdtc:``) with an underscore."""
    for old, new in PREFIX_RENAMES:
        if name.startswith(old):
            return new + name[len(old):]
    return name


class _Node:
    __slots__ = ("name", "attrs", "children", "texts")

    def __init__(self, name, attrs):
        self.name, self.attrs, self.children, self.texts = name, attrs, [], [""]


def parse_tree(content: bytes) -> _Node:
    """Element tree with raw names; ``texts`` holds text before, between and after children."""
    parser = xml.parsers.expat.ParserCreate()
    parser.ordered_attributes = True
    stack: list[_Node] = []
    root: list[_Node] = []

    def start(name, attrs):
        node = _Node(name, list(zip(attrs[::2], attrs[1::2])))
        if stack:
            stack[-1].children.append(node)
            stack[-1].texts.append("")
        else:
            root.append(node)
        stack.append(node)

    def end(name):
        stack.pop()

    def chars(data):
        if stack:
            stack[-1].texts[-1] += data

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.Parse(content, True)
    return root[0]


def own_text(node: _Node) -> str:
    """The element's direct text pieces, joined and then trimmed."""
    return "".join(node.texts).strip()


def fields_of(node: _Node) -> dict[str, list]:
    """Attributes, children and text of an element by their names in the JSON object; each value is text or an element."""
    fields: dict[str, list] = {}
    child_names = {clean_name(c.name) for c in node.children}
    for k, v in node.attrs:
        name = clean_name(k)
        fields[name + "_attr" if name in child_names else name] = [v]
    grouped: dict[str, list] = {}
    for c in node.children:
        grouped.setdefault(clean_name(c.name), []).append(c)
    fields |= grouped
    text = own_text(node)
    if text:  # a child or attribute of that name: its values come first
        fields["text"] = [*fields.get("text", []), text]
    return fields


def to_json_document(content: bytes) -> str:
    """One XML document as JSON text keyed by its root element name.

    What is still to be written waits on a list, so documents of any depth convert.
    """
    root = parse_tree(content)
    out, waiting = [], ["}", root, f"{{{json.dumps(clean_name(root.name), ensure_ascii=False)}: "]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.attrs and not part.children:
            out.append(json.dumps(own_text(part) or None, ensure_ascii=False))
        else:
            parts = []
            for name, values in fields_of(part).items():
                parts += [", " if parts else "{", json.dumps(name, ensure_ascii=False), ": ["[:3 if len(values) > 1 else 2]]
                for i, value in enumerate(values):
                    parts += [", "] * (i > 0) + [json.dumps(value, ensure_ascii=False) if isinstance(value, str) else value]
                parts += ["]"] * (len(values) > 1)
            waiting += reversed([*parts, "}"])
    return "".join(out)


def _convert_batches(batches):
    for batch in batches:
        out = {n: [] for n in _ARROW_SCHEMA.names}
        for bucket, key, content in zip(batch.column("bucket").to_pylist(), batch.column("key").to_pylist(),
                                        batch.column("content").to_pylist()):
            try:
                doc, err = to_json_document(content or b""), None
            except Exception as exc:
                doc, err = None, f"{type(exc).__name__}: {exc}"
            out["bucket"].append(bucket)
            out["key"].append(key)
            out["document"].append(doc)
            out["error"].append(err)
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)


def xml_documents(files: DataFrame) -> DataFrame:
    """(bucket, key, document JSON text, error) for each file (bucket, key, content)."""
    return files.select("bucket", "key", "content").mapInArrow(_convert_batches, DOC_SCHEMA)


ITEM_SCHEMA = ("bucket string, key string, item_no int, document_type string, document_id string, sku string, "
               "qty string, description string, currency string, total string, error string")
_ITEM_ARROW = pa.schema([(name, pa.int32() if kind == "int" else pa.string())
                         for name, kind in (column.split() for column in ITEM_SCHEMA.split(", "))])
ITEM_ROWS_PER_BATCH = 10_000
WHOLE_NUMBER = r"^[+-]?\d+$"
MONEY = r"^[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})$"


def _document_items(content: bytes):
    """Values of every ``item`` directly below the root, in document order, with the root's own."""
    root = parse_tree(content)
    total = next((c for c in root.children if c.name == "total"), None)
    head = {"document_type": root.name, "document_id": dict(root.attrs).get("id"),
            "currency": dict(total.attrs).get("currency") if total else None,
            "total": own_text(total) if total else None}
    items = [c for c in root.children if c.name == "item"]
    for n, item in enumerate(items, start=1):
        attrs = dict(item.attrs)
        yield head | {"item_no": n, "sku": attrs.get("sku"), "qty": attrs.get("qty"), "description": own_text(item) or None}


def _item_batches(batches):
    for batch in batches:
        rows = []
        for file in batch.to_pylist():
            where = {"bucket": file["bucket"], "key": file["key"]}
            try:
                for item in _document_items(file["content"] or b""):
                    rows.append(where | item)
                    if len(rows) == ITEM_ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ITEM_ARROW)
                        rows = []
            except xml.parsers.expat.ExpatError as exc:
                rows.append(where | {"error": f"{type(exc).__name__}: {exc}"})
        yield pa.RecordBatch.from_pylist(rows, schema=_ITEM_ARROW)


def document_items(files: DataFrame) -> DataFrame:
    """One typed row per item line of each document, or one with ``error`` for a malformed document."""
    raw = files.select("bucket", "key", "content").mapInArrow(_item_batches, ITEM_SCHEMA)
    quantity, total = F.trim("qty"), F.trim("total")
    return raw.select(
        "bucket", "key", "item_no", "document_type", "document_id", "sku",
        F.when(quantity.rlike(WHOLE_NUMBER), quantity.try_cast("bigint")).alias("quantity"), "description", "currency",
        F.when(total.rlike(MONEY), total.try_cast("decimal(18,2)")).alias("total"), "error")

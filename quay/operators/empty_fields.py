"""Drop fields that never hold a value from JSON records, at any depth.

A field is known by its chain of names from the top; objects in an array share
the array's place. First every record reports the places that hold a value,
then each dataset's records lose the fields at all other places. Both steps read
a record once from left to right, so depth does not matter and numbers keep their spelling.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\],:]|[^\s{}\[\],:"]+')
TOP = 0


def place_below(parent: int, name: str) -> int:
    """The number of a field's place: a digest of its parent's and its own name."""
    return int.from_bytes(hashlib.blake2b(name.encode("utf-8", "replace"), digest_size=8, key=parent.to_bytes(8, "big", signed=True)).digest(), "big", signed=True)


def values_of(record: str) -> Iterator[tuple[str, str | None, int]]:
    """(token, field name as written, place) of every value in a valid JSON text; closing brackets come as tokens too."""
    open_: list[tuple[bool, int]] = []
    tokens = iter(TOKEN.findall(record))
    for token in tokens:
        if token in (",", ":"):
            continue
        if token in ("}", "]"):
            open_.pop()
            yield token, None, TOP
            continue
        in_object, place = open_[-1] if open_ else (False, TOP)
        name = None
        if in_object:
            name, _, token = token, next(tokens), next(tokens)
            place = place_below(place, json.loads(name, strict=False))
        if token in ("{", "["):
            open_.append((token == "{", place))
        yield token, name, place


def filled_places(record: str) -> set[int]:
    """Places that hold a value: anything but null and objects without filled fields."""
    filled: set[int] = set()
    open_: list[int] = []
    for token, _, place in values_of(record):
        if token in ("}", "]"):
            open_.pop()
            continue
        if token not in ("{", "null"):
            filled.add(place)
            for above in reversed(open_):
                if above in filled:
                    break
                filled.add(above)
        if token in ("{", "["):
            open_.append(place)
    return filled


def without_fields(record: str, filled: set[int]) -> str:
    """The record without fields at other places than the ``filled`` ones."""
    out, first, dropping = [], True, 0
    for token, name, place in values_of(record):
        if dropping:
            dropping += (token in ("{", "[")) - (token in ("}", "]"))
        elif token in ("}", "]"):
            out.append(token)
            first = False
        elif name is not None and place not in filled:
            dropping = int(token == "{")
        else:
            out.append(("" if first else ",") + (f"{name}:" if name else "") + token)
            first = token in ("{", "[")
    return "".join(out)


def _report_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, set[int]] = {}
        for dataset, record in zip(batch.column("dataset").to_pylist(), batch.column("record").to_pylist()):
            found.setdefault(dataset, set()).update(filled_places(record))
        rows = [(dataset, place) for dataset, places in found.items() for place in places]
        yield pa.record_batch([pa.array([d for d, _ in rows], pa.string()), pa.array([p for _, p in rows], pa.int64())], ["dataset", "place"])


def _drop_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = [without_fields(record, set(filled or ())) for record, filled in zip(batch.column("record").to_pylist(), batch.column("filled").to_pylist())]
        yield pa.record_batch([batch.column("row"), pa.array(records, pa.string())], ["row", "record"])


def drop_empty_fields(records: DataFrame, dataset: list[str], record_col: str = "record") -> DataFrame:
    """The same rows; a field goes from all records of a dataset if it holds no value in any of them.

    ``record_col`` holds one JSON object per row. Nulls in fields that other
    records fill stay, and so do arrays, empty ones included, with their elements.
    """
    name = F.to_json(F.struct(*dataset), {"ignoreNullFields": "false"}).alias("dataset")
    rows = records.select(F.struct(*(c for c in records.columns if c != record_col)).alias("row"), name, F.col(record_col).alias("record"))
    places = rows.select("dataset", "record").mapInArrow(_report_places, "dataset string, place bigint")
    filled = places.groupBy("dataset").agg(F.collect_set("place").alias("filled"))  # as many as the dataset has field names
    row_type = rows.schema["row"].dataType.simpleString()
    pruned = rows.join(filled, "dataset", "left").select("row", "record", "filled").mapInArrow(_drop_fields, f"row {row_type}, record string")
    return pruned.select("row.*", F.col("record").alias(record_col))

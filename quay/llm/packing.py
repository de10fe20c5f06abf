"""Pack tokenized documents into training sequences of bounded length.

Each partition packs online with a bounded number of open windows. Windows
still open when a partition ends are merged across partitions, so the padding
does not grow with the number of tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quay.llm.bpe import encoder_for
from quay.session import fresh_dir

ID_BYTES = 4
#: A window's number is its partition's number and a count within the partition.
PER_PARTITION = 1 << 32
#: Partitions whose open windows are merged by one task.
MERGED_TOGETHER = 256
ROWS_OUT = 2_000


class OpenWindows:
    """Best-fit placement into at most ``most`` open windows of ``size`` tokens."""

    def __init__(self, size: int, most: int, first: int):
        self.size, self.most, self.next = size, most, first
        self.room: list[tuple[int, int]] = []  # (free tokens, window), ascending

    def place(self, length: int) -> tuple[int, int, int | None]:
        """Window and offset for a piece, and the window closed to make place for a new one, if any."""
        closed = None
        at = bisect_left(self.room, (length, -1))
        if at < len(self.room):
            free, window = self.room.pop(at)
        else:
            if len(self.room) >= self.most:
                closed = self.room.pop(0)[1]  # none fits: the fullest one goes
            free, window = self.size, self.next
            self.next += 1
        insort(self.room, (free - length, window))
        return window, self.size - free, closed


def _pack_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, size: int, end_id: int,
                  most: int) -> Iterator[pa.RecordBatch]:
    """Rows (id, start, ids, doc_tokens, window, offset, open), held back until their window is closed."""
    encoder, end = encoder_for(tokenizer), end_id.to_bytes(ID_BYTES, "little")
    windows = OpenWindows(size, most, TaskContext.get().partitionId() * PER_PARTITION)
    waiting: dict[int, list[tuple]] = {}
    done: list[tuple] = []
    id_type = None

    def rows(values: list[tuple], is_open: bool) -> pa.RecordBatch:
        cols = list(zip(*values)) if values else [[]] * 6
        types = [id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.record_batch([*(pa.array(c, t) for c, t in zip(cols, types)), pa.array([is_open] * len(values), pa.bool_())],
                               ["id", "start", "ids", "doc_tokens", "window", "offset", "open"])

    for batch in batches:
        id_type = batch.column("id").type
        for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            ids = encoder.of(text.as_py()) + end
            total = len(ids) // ID_BYTES
            for start in range(0, total, size):
                piece = ids[start * ID_BYTES:(start + size) * ID_BYTES]
                window, offset, closed = windows.place(len(piece) // ID_BYTES)
                waiting.setdefault(window, []).append((doc_id, start, piece, total, window, offset))
                if closed is not None:
                    done += waiting.pop(closed)
            if len(done) >= ROWS_OUT:
                yield rows(done, False)
                done = []
    if id_type is not None:
        yield rows(done, False)
        yield rows([r for pieces in waiting.values() for r in pieces], True)


def _merge_windows(group: pd.DataFrame, size: int, most: int) -> pd.DataFrame:
    """Put whole windows together, the longest first; a merged window keeps its first member's number."""
    group = group.sort_values(["filled", "window"], ascending=[False, True])
    windows, names, out = OpenWindows(size, most, 0), {}, []
    for window, filled in zip(group["window"], group["filled"]):
        into, base, _ = windows.place(int(filled))
        out.append((window, names.setdefault(into, window), base))
    return pd.DataFrame(out, columns=["window", "sequence_id", "base"])


def pack_documents(texts: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", size: int = 2048,
                   end_id: int = 1, open_windows: int = 64) -> DataFrame:
    """Pieces of all documents, placed without gaps into sequences of at most ``size`` tokens.

    A document is its text's token ids followed by ``end_id``; a null or empty
    text is that id alone. Documents longer than ``size`` are cut at its
    multiples, others stay whole. Returns ``id_col``, ``start`` (the document's
    tokens before the piece), ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place there).
    Repeated rows are packed each on their own; other columns are ignored.

    Pieces are written once to the shared folder, since the merged windows
    must match the pieces that made them even if a task runs again.
    """
    spark = texts.sparkSession
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    folder = fresh_dir(spark, "packed-pieces")
    (rows.mapInArrow(partial(_pack_batches, tokenizer=tokenizer, size=size, end_id=end_id, most=open_windows),
                     f"id {id_type}, start bigint, ids binary, doc_tokens bigint, window bigint, offset bigint, open boolean")
     .write.option("compression", "zstd").parquet(folder))
    pieces = spark.read.schema(
        f"id {id_type}, start bigint, ids binary, doc_tokens bigint, window bigint, offset bigint, open boolean").parquet(folder)

    left = pieces.filter("open")
    end = F.col("offset") + (F.octet_length("ids") / ID_BYTES).cast("bigint")
    merged = (left.groupBy("window").agg(F.max(end).alias("filled"))
              .groupBy(F.floor(F.col("window") / (PER_PARTITION * MERGED_TOGETHER)).alias("part"))
              .applyInPandas(lambda g: _merge_windows(g, size, open_windows), "window bigint, sequence_id bigint, base bigint"))
    cols = [F.col("id").alias(id_col), "start", "ids", "doc_tokens"]
    return (pieces.filter(~F.col("open")).select(*cols, F.col("window").alias("sequence_id"), "offset")
            .unionByName(left.join(merged, "window").select(*cols, "sequence_id", (F.col("offset") + F.col("base")).alias("offset"))))

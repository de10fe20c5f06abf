"""Near-duplicate documents: circulant MinHash finds candidates, full shingle sets confirm them.

1. Every text becomes its set of word shingles. Equal sets form one class and
   are treated once from there on.
2. Two permutations give the whole MinHash signature: the first places a
   shingle on a circle, the second, shifted by one place per coordinate, ranks
   the places. Bands of the signature join classes into candidate families.
3. Inside a family the exact overlaps are computed in blocks of bounded size,
   until every pair of classes is known to be linked, to be connected anyway,
   or not to be alike. The blocks of a large family first meet a few leaders
   only, which connects nearly all copies; what stays apart then meets all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quay.operators.components import components
from quay.llm.words import hash_words, ordered_hash, shingles, space_words
from quay.session import shared_root

#: Bands and rows per band. Sets that share 80 percent miss each other in all bands once in 300,000 times.
BANDS, ROWS = 32, 5
#: Places on the circle.
CIRCLE_BITS = 20
#: Shingles of one block of a family. Larger families are compared block by block.
BLOCK_SHINGLES = 250_000
#: Classes of a large family that every block meets first, about.
LEADERS = 16
SEED = 7


@cache
def circulant() -> np.ndarray:
    """Row p holds the ranks of place p under all shifts of the second permutation."""
    ranks = np.random.default_rng(SEED).permutation(1 << CIRCLE_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(ranks, ranks[:BANDS * ROWS - 1]), BANDS * ROWS)


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash signature of a set that is not empty; the hash itself is the first permutation."""
    ranks, places = circulant(), (hashes >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    return np.min([ranks[places[i:i + 2048]].min(axis=0) for i in range(0, len(places), 2048)], axis=0)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, the band's number included."""
    bands = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    return ordered_hash([np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]), *(bands[:, :, i] for i in range(ROWS))])


def text_set(text: str | None, size: int) -> np.ndarray:
    return shingles(hash_words(space_words(text)), size)


def _sketch_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Per text: size of its set, a digest of the set, and the keys of its bands."""
    for batch in batches:
        counts, digests, keys = [], [], []
        for text in batch.column("text"):
            found = text_set(text.as_py(), size)
            counts.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            keys.append(band_keys(signature(found))[0].view(np.int64) if len(found) else None)
        yield pa.record_batch([batch.column("id"), batch.column("text_hash"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                               pa.array(keys, pa.list_(pa.int64()))], ["id", "text_hash", "n_shingles", "node", "keys"])


def _set_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [text_set(text.as_py(), size).tobytes() for text in batch.column("text")]
        yield pa.record_batch([batch.column("family"), batch.column("node"), batch.column("groups"), pa.array(sets, pa.binary())],
                              ["family", "node", "groups", "members"])


def linked_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component number of each set, two sets being linked from ``percent`` of shared members on.

    One set at a time is compared with all others. Pairs inside a component
    need no comparison, so the sets outside the largest component suffice.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes)[:-1])
    component, compared, mark = np.arange(len(sets)), np.zeros(len(sets), bool), np.zeros(codes.max() + 1, np.int32)
    while True:
        largest = np.bincount(component).argmax()
        rest = np.flatnonzero(~compared & (component != largest))
        if not len(rest):
            return component
        one = rest[sizes[rest].argmax()]
        own = codes[starts[one]:starts[one] + sizes[one]]
        mark[own] = 1
        shared = np.add.reduceat(mark[codes], starts)
        mark[own] = 0
        compared[one] = True
        alike = 100 * shared >= percent * (sizes[one] + sizes - shared)
        component[np.isin(component, component[alike])] = component[one]


def _link_block(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect what is alike within a group of classes: each to the first of its component."""
    nodes = table.column("node").to_pylist()
    component = linked_components([np.frombuffer(s.as_py(), np.uint64) for s in table.column("members")], percent)
    _, first, which = np.unique(component, return_index=True, return_inverse=True)
    pairs = [(nodes[i], nodes[first[c]]) for i, c in enumerate(which) if i != first[c]]
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.binary()), "b": pa.array([b for _, b in pairs], pa.binary())})


def near_duplicates(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` (the least id it is connected with) and ``kept``.

    Two documents are linked if they share at least ``percent`` of all distinct
    shingles of ``size`` words that either has; components follow the links.
    ``kept`` marks the document whose id names the component. A text with fewer
    words is one shingle. Texts without words stand alone. Each row gives one
    row; rows that repeat an id are linked only by their texts, and a row
    without an id is kept if its component has no id at all.
    """
    component = F.when(F.col("chosen").isNull(), F.col("id")).otherwise(F.col("chosen.id"))
    return _with_chosen(texts, id_col, text_col, size, percent).select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def distinct_texts(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Drop near-duplicates: one row of each component stays, also where rows repeat an id or have none.

    Of texts without words, one row stays for each id and text.
    """
    rows = _with_chosen(texts.select(id_col, text_col), id_col, text_col, size, percent)
    is_chosen = F.col("id").eqNullSafe(F.col("chosen.id")) & (F.col("text_hash") == F.col("chosen.text_hash"))
    kept = rows.filter(F.col("chosen").isNull() | is_chosen).select(F.col("id").alias("_id"), F.col("text_hash").alias("_kept_hash")).distinct()
    hashed = texts.withColumn("_text_hash", F.xxhash64(text_col))
    same = (hashed["_text_hash"] == kept["_kept_hash"]) & hashed[id_col].eqNullSafe(kept["_id"])
    return hashed.join(kept, same, "left_semi").dropDuplicates([id_col, "_text_hash"]).select(texts.columns)


def _with_chosen(texts: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Per row ``id``, ``text_hash``, ``n_shingles`` and ``chosen``: the row with the least id of its component, null for texts without words."""
    spark = texts.sparkSession
    shared_root(spark)
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    id_type = rows.schema["id"].dataType.simpleString()
    sketches = rows.mapInArrow(partial(_sketch_batches, size=size), 
                               f"id {id_type}, text_hash bigint, n_shingles bigint, node binary, keys array<bigint>").checkpoint()

    classes = sketches.filter("node is not null").groupBy("node").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("copy"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
    banded = classes.select("node", F.explode("keys").alias("key"))
    hubs = banded.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub != last").select("key", "hub")
    families = components(banded.join(hubs, "key").filter("node != hub").select("node", "hub"), "node", "hub").withColumnRenamed("root", "family")

    roots = _confirmed_components(rows, sketches, families, size, percent)
    own = classes.select("node", "copy")
    least = roots.join(own, "node").groupBy("root").agg(F.min("copy").alias("least"))
    chosen = own.join(roots.join(least, "root").select("node", "least"), "node", "left").select("node", F.coalesce("least", "copy").alias("chosen"))
    return sketches.select("id", "text_hash", "n_shingles", "node").join(chosen, "node", "left").drop("node")


def _confirmed_components(rows: DataFrame, sketches: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``root`` of connected classes; links are confirmed on the full sets of one document of each class.

    A family of one block is compared at once. In a larger one, each block is
    first compared within itself and with the family's leaders. Classes outside
    the family's largest component so far are then compared with all of it, so
    every pair of classes that is not connected by then meets in some group.
    Both comparisons use one copy of the members' texts, so that the other texts
    are shuffled only once, however many families are large.
    """
    classes = sketches.join(families, "node").groupBy("node", "family").agg(F.min(F.struct("id", "text_hash")).alias("copy"), F.first("n_shingles").alias("n_shingles"))
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int")
    sizes = classes.groupBy("family").agg(blocks.alias("blocks"), F.ceil(F.count("*") / LEADERS).alias("leader_every"))
    placed = classes.join(sizes, "family").withColumns({
        "block": _share("node", 0, "blocks"), "leads": _share("node", 1, "leader_every") == 0}).checkpoint()

    def pairs(firsts: Column, second: Column) -> Column:
        return F.transform(firsts, lambda first: F.struct(first.alias("i"), second.alias("j")))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    met = F.when(F.col("leads"), everywhere).otherwise(F.array("block"))
    same = (rows["text_hash"] == placed["copy.text_hash"]) & rows["id"].eqNullSafe(placed["copy.id"])
    members = rows.join(placed, same).select("family", "node", "block", "blocks", "leads", "text")
    large = placed.filter("blocks > 1")
    compared_once = large.isEmpty()
    if not compared_once:
        members = members.checkpoint()
    roots = components(_links(members.withColumn("groups", pairs(met, F.lit(0))), size, percent))
    if compared_once:
        return roots

    rooted = large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    largest = rooted.groupBy("family", "root").count().groupBy("family").agg(F.max(F.struct("count", "root")).alias("largest"))
    rooted = rooted.join(largest, "family").withColumn("apart", F.col("root") != F.col("largest.root"))
    rest = rooted.filter("apart").groupBy("family").agg(blocks.alias("rest_blocks"))
    # a class apart meets all blocks, and every class meets all blocks of classes apart
    as_apart = F.transform(everywhere, lambda block: F.struct(F.col("rest_block").alias("i"), block.alias("j")))
    groups = F.array_union(pairs(F.sequence(F.lit(0), F.col("rest_blocks") - 1), F.col("block")),
                           F.when(F.col("apart"), as_apart).otherwise(F.array().cast("array<struct<i:int,j:int>>")))
    meeting = rooted.join(rest, "family").withColumn("rest_block", _share("node", 2, "rest_blocks")).select("node", groups.alias("groups"))
    again = members.filter("blocks > 1").join(meeting, "node")
    return components(roots.select("node", "root").union(_links(again, size, percent)), "node", "root")


def _share(col: str, salt: int, parts: str) -> Column:
    """Which of so many equal parts a value falls into, independently for each ``salt``."""
    return F.pmod(F.xxhash64(col, F.lit(salt)), F.col(parts)).cast("int")


def _links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between classes of a family that share one of their ``groups``."""
    sets = members.select("family", "node", "groups", "text") \
        .mapInArrow(partial(_set_batches, size=size), "family binary, node binary, groups array<struct<i:int,j:int>>, members binary")

    def link_block(group: pa.Table) -> pa.Table:
        return _link_block(group, percent)
    return (sets.select("family", "node", "members", F.explode("groups").alias("group"))
            .groupBy("family", "group").applyInArrow(link_block, "a binary, b binary"))

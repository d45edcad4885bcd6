"""Near-duplicate texts by SimHash: fingerprints within a few bits of each other, found with BK-trees.

Texts of one fingerprint are one node.  Two fingerprints that differ in at most
two bits agree on one of three bit ranges, so they meet in a shard keyed by that
range.  Each shard becomes a BK-tree (children keyed by their distance to the
parent) in which every fingerprint looks for those within the radius.  A shard
too large for one tree is split once more by ranges of the bits that are left.
What is then still too large is a dense cluster; its fingerprints meet at the
values one bit away from them, of which no more than 65 can share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fundcast.llm.components import connected_components
from fundcast.runtime import ROW_KEY, run_dir, with_row_key, write_table

ALL_BITS = (1 << 64) - 1
#: Bits in which linked fingerprints may differ.
RADIUS = 2
#: Times that shards are split by bit ranges before dense clusters are told apart.
SPLITS = 2
#: Hashes whose bits are counted at once; bounds the memory of a very long text.
COUNTED_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included; 0 without words.

    Words are split at ASCII whitespace after lower-casing A-Z.  A text of fewer
    words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, n, COUNTED_AT_ONCE):
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[i:i + COUNTED_AT_ONCE], stops[i:i + COUNTED_AT_ONCE])],
                          "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def _simhash(text: pd.Series, shingle_words: pd.Series) -> pd.Series:
    return pd.Series([simhash(t or b"", k) for t, k in zip(text, shingle_words)], dtype="uint64").astype("int64")


class BKTree:
    """Fingerprints in a tree where each child hangs at its bit distance to the parent."""

    def __init__(self) -> None:
        self.fingerprints: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, fingerprint: int, radius: int) -> list[int]:
        """Positions of the fingerprints at most ``radius`` bits away; follows only edges that can lead to them."""
        found, todo = [], [0] if self.fingerprints else []
        while todo:
            at = todo.pop()
            distance = (fingerprint ^ self.fingerprints[at]).bit_count()
            if distance <= radius:
                found.append(at)
            todo += [child for edge, child in self.children[at].items() if abs(edge - distance) <= radius]
        return found

    def add(self, fingerprint: int) -> None:
        new, at = len(self.fingerprints), 0
        self.fingerprints.append(fingerprint)
        self.children.append({})
        while at != new:
            at = self.children[at].setdefault((fingerprint ^ self.fingerprints[at]).bit_count(), new)


def _shard_links(nodes: list[int], fingerprints: list[int]) -> Iterator[tuple[int, int]]:
    """Links that join the shard's nodes as all pairs within the radius would, without writing all those pairs."""
    tree, root = BKTree(), list(range(len(nodes)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, fingerprint in enumerate(fingerprints):
        fingerprint &= ALL_BITS
        for j in tree.within(fingerprint, RADIUS):
            if (a := top(i)) != (b := top(j)):
                root[max(a, b)] = min(a, b)
                yield nodes[i], nodes[j]
        tree.add(fingerprint)


def _ranges(fixed: int) -> list[int]:
    """The bits outside ``fixed``, cut into ranges one of which close fingerprints share; each comes with ``fixed``."""
    free = [b for b in range(64) if not fixed >> b & 1]
    masks = [fixed | sum(1 << int(b) for b in part) for part in np.array_split(free, RADIUS + 1)]
    return [_signed(m) for m in masks]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def similar_fingerprints(nodes: DataFrame, tree_size: int = 1024) -> DataFrame:
    """Links (``a``, ``b``) between the ``node``s whose ``fingerprint``s are at most two bits apart.

    The links connect exactly the nodes that all such pairs would connect.
    """
    out, links = run_dir(nodes.sparkSession, "simhash"), []
    pending, fixed = nodes.select("node", "fingerprint", F.lit(0).cast("long").alias("fixed")), [0]
    for split in range(SPLITS):
        ranges = {f: _ranges(f & ALL_BITS) for f in fixed}
        fixed = sorted({m for masks in ranges.values() for m in masks})
        by_fixed = F.create_map(*[x for f, masks in ranges.items() for x in (
            F.lit(f).cast("long"), F.array(*[F.lit(m).cast("long") for m in masks]))])
        keyed = (pending.select("node", "fingerprint", F.explode(by_fixed[F.col("fixed")]).alias("fixed"))
                 .withColumn("value", F.col("fingerprint").bitwiseAND(F.col("fixed"))))
        sizes = keyed.groupBy("fixed", "value").agg(F.count("*").alias("members")).where("members > 1")
        level = write_table(keyed.join(sizes, ["fixed", "value"]), f"{out}/{split}")
        shards = (level.where(F.col("members") <= tree_size).groupBy("fixed", "value")
                  .agg(F.collect_list("node").alias("nodes"), F.collect_list("fingerprint").alias("fingerprints")))
        links.append(shards.select("nodes", "fingerprints").mapInArrow(_search_shards, "a long, b long"))
        pending = level.where(F.col("members") > tree_size).select("node", "fingerprint", "fixed")
        if pending.isEmpty():
            return reduce(DataFrame.union, links)
    return reduce(DataFrame.union, [*links, _dense_links(pending.select("node", "fingerprint").distinct())])


def _dense_links(nodes: DataFrame) -> DataFrame:
    """Links of a cluster too dense for trees: fingerprints two bits apart share a value one bit from both."""
    near = F.array(*[F.lit(_signed(1 << b)).cast("long") for b in range(64)], F.lit(0).cast("long"))
    meeting = nodes.select("node", F.explode(F.transform(near, lambda b: b.bitwiseXOR(F.col("fingerprint")))).alias("value"))
    return meeting.groupBy("value").agg(F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1).select(
        F.explode("nodes").alias("a"), F.array_min("nodes").alias("b")).where("a != b")


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [p for nodes, prints in zip(batch["nodes"].to_pylist(), batch["fingerprints"].to_pylist())
                 for p in _shard_links(nodes, prints)]
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def _linked(docs: DataFrame, own: Column, text_col: str, shingle_words: int) -> DataFrame:
    """One row per document: ``own``, ``fingerprint`` and ``first``, the smallest ``own`` that it is linked to.

    Fingerprints are linked, not ids, so ids may be missing or repeated.
    """
    out = run_dir(docs.sparkSession, "near-duplicates")
    prints = write_table(docs.select(
        own.alias("own"), _simhash(F.col(text_col).cast("binary"), F.lit(shingle_words)).alias("fingerprint")), f"{out}/fingerprints")
    nodes = write_table(prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min("own").alias("first")), f"{out}/nodes")
    merged = connected_components(similar_fingerprints(nodes.select("node", F.col("node").alias("fingerprint"))))
    members = write_table(nodes.join(merged, "node", "left").select(
        F.col("node").alias("fingerprint"), F.coalesce("component", "node").alias("component"), "first"), f"{out}/members")
    smallest = members.groupBy("component").agg(F.min("first").alias("first"))
    return prints.join(members.drop("first").join(smallest, "component"), "fingerprint").select("own", "fingerprint", "first")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id it is linked to.

    NULL, empty and blank texts share fingerprint zero and are linked like any
    other.  ``component_id`` is NULL where no linked row has an id.
    """
    return _linked(docs, F.col(id_col), text_col, shingle_words).select(
        F.col("own").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """The documents without their near duplicates: of each linked group, one row with the smallest id stays.

    Rows without an id come last, and of several rows with one id the first stays.
    """
    rows = with_row_key(docs)
    order = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(ROW_KEY).alias("key"))
    copies = write_table(_linked(rows, order, text_col, shingle_words).where("own.key != first.key").select(
        F.col("own.key").alias(ROW_KEY)), run_dir(docs.sparkSession, "copies"))
    return rows.join(copies, ROW_KEY, "left_anti").select(*docs.columns)

"""Alignment of two tokenizers: which of their tokens cover the same text, and how well each pair is supported.

Tokens are byte ranges.  Where tokens of both tokenizers end together, the text
falls into groups.  They are found by pointer jumping: every token points to the
token that reaches farthest right of those it overlaps, and pointers are doubled
until each rests on the last token of its group, which labels the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.llm.vocabularies import byte_bpe, piece_bpe
from fundcast.runtime import ROW_KEY, run_dir, with_row_key, write_table

#: Bytes of text aligned at once; a longer text is aligned alone.
ALIGNED_AT_ONCE = 1 << 21
#: Pairs of ids up to which their table is broadcast (some 100 MB).
BROADCAST_ROWS = 1_000_000


def group_labels(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group (from 0, left to right) of every token of two rows of tokens, given the bytes at which they end.

    Both rows cover the same bytes without gaps.
    """
    n = len(ends_a)
    tokens_b = np.arange(n, n + len(ends_b))
    reach = np.searchsorted(ends_a, ends_b)
    farthest = np.concatenate((n + np.searchsorted(ends_b, ends_a), np.where(ends_a[reach] > ends_b, reach, tokens_b)))
    last = farthest[n:] == tokens_b
    moving = np.arange(len(farthest))
    while len(moving):
        now = farthest[moving]
        further = farthest[now]
        farthest[moving] = further
        moving = moving[further != now]
    number = np.cumsum(last) - 1
    labels = number[farthest - n]
    return labels[:n], labels[n:]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of every pair of tokens, one of each row, that share a byte."""
    first = np.searchsorted(ends_b, np.concatenate(([0], ends_a[:-1])), side="right")
    many = np.searchsorted(ends_b, ends_a) - first + 1
    a = np.repeat(np.arange(len(ends_a)), many)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)


class DecimalIds:
    """Writes rows of ids as decimal text, each with a separator after it."""

    def __init__(self, n_ids: int) -> None:
        width = len(str(n_ids))
        self.text = np.array([list(f"{i:>{width}} ".encode()) for i in range(n_ids)], np.uint8)
        self.sizes = (self.text[:, :-1] != 32).sum(axis=1) + 1

    def write(self, ids: np.ndarray, separators: np.ndarray) -> bytes:
        text = self.text[ids]
        text[:, -1] = separators
        return text[text != 32].tobytes()


def _bounds(counts: list[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def _align(encoded: list[tuple[list[int], list[int]]], sizes_a: np.ndarray, sizes_b: np.ndarray, decimal: DecimalIds) -> dict:
    """Groups and links of texts given as their ids in both tokenizers; texts follow each other in all arrays."""
    at_a, at_b = _bounds([len(a) for a, _ in encoded]), _bounds([len(b) for _, b in encoded])
    ids_a = np.fromiter(chain.from_iterable(a for a, _ in encoded), np.int64, at_a[-1])
    ids_b = np.fromiter(chain.from_iterable(b for _, b in encoded), np.int64, at_b[-1])
    ends_a, ends_b = np.cumsum(sizes_a[ids_a]), np.cumsum(sizes_b[ids_b])
    groups_a, groups_b = group_labels(ends_a, ends_b)
    n_groups = int(groups_a[-1]) + 1
    in_a, in_b = np.bincount(groups_a, minlength=n_groups), np.bincount(groups_b, minlength=n_groups)
    # In the written order each group has its tokens of a, then those of b.
    to_a = np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[groups_a]
    to_b = np.arange(len(ids_b)) + np.cumsum(in_a)[groups_b]
    ids, separators = np.empty(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
    ids[to_a], ids[to_b] = ids_a, ids_b
    separators[np.cumsum(in_a + in_b) - in_b - 1] = ord("|")
    separators[np.cumsum(in_a + in_b) - 1] = ord(";")
    written = decimal.write(ids, separators)
    text_ends = _bounds(decimal.sizes[ids])[at_a + at_b]

    link_a, link_b = overlaps(ends_a, ends_b)
    text_of = np.repeat(np.arange(len(encoded)), np.diff(at_a))
    pairs, times = np.unique((text_of[link_a] * len(sizes_a) + ids_a[link_a]) * len(sizes_b) + ids_b[link_b], return_counts=True)
    pairs, b = np.divmod(pairs, len(sizes_b))
    text, a = np.divmod(pairs, len(sizes_a))
    return {
        "n_a": np.diff(at_a), "n_b": np.diff(at_b), "n_groups": np.diff(np.concatenate(([0], groups_a[at_a[1:] - 1] + 1))),
        "groups": [written[i:j - 1] for i, j in zip(text_ends[:-1].tolist(), text_ends[1:].tolist())],
        "links": (np.searchsorted(text, np.arange(len(encoded) + 1)), a, b, times)}


def align_tokens(docs: DataFrame, bytes_path: str | None = None, pieces_path: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: how the tokens of a byte-level BPE file (a) and a SentencePiece file (b) cover it.

    ``groups`` lists the ids group by group, as in ``a1,a2|b1;a3|b2,b3``.
    ``links`` holds each pair of ids whose tokens overlap, and how many times.
    A space is put before the text, as SentencePiece does.  NULL and empty texts,
    and those whose tokens do not spell the text again, have no tokens.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_bpe(bytes_path), piece_bpe(pieces_path)
        tables = [t.entries for t in (first, second)]
        sizes_a, sizes_b = (np.array([len(t.get(i, b"")) for i in range(max(t) + 1)]) for t in tables)
        decimal = DecimalIds(max(len(sizes_a), len(sizes_b)))

        def encode(text: bytes) -> tuple[list[int], list[int]] | None:
            if not text:
                return None
            plain = text.decode(errors="replace")
            ids = first.encode(" " + plain, plain=True), second.encode(plain)
            spelled = [b"".join(map(table.__getitem__, found)) for table, found in zip(tables, ids)]
            return ids if spelled == [b" " + text] * 2 else None

        def emit(keys: list, texts: list) -> pa.RecordBatch:
            full = np.array([t is not None for t in texts])
            counts = {c: np.zeros(len(texts), np.int64) for c in ("n_a", "n_b", "n_groups")}
            groups, at, a, b, times = np.full(len(texts), b"", object), np.zeros(len(texts) + 1, np.int64), *[np.zeros(0, np.int64)] * 3
            if full.any():
                found = _align([t for t in texts if t is not None], sizes_a, sizes_b, decimal)
                for c, values in counts.items():
                    values[full] = found[c]
                groups[full] = found["groups"]
                starts, a, b, times = found["links"]
                at = starts[_bounds(full)]
            link = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (a, b, times)], ["a", "b", "times"])
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, id_type), *map(pa.array, counts.values()), pa.array(groups, pa.binary()).cast(pa.string()),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), link)], ["id", *counts, "groups", "links"])

        for batch in batches:
            id_type, keys, texts, size = batch["id"].type, [], [], 0
            for key, text in zip(batch["id"].to_pylist(), batch["text"]):
                text = text.as_py() or b""
                keys.append(key)
                texts.append(encode(text))
                size += len(text)
                if size >= ALIGNED_AT_ONCE:
                    yield emit(keys, texts)
                    keys, texts, size = [], [], 0
            if keys:
                yield emit(keys, texts)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(align, f"id {texts.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups string, "
                            "links array<struct<a: int, b: int, times: int>>").withColumnRenamed("id", id_col)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` texts with the support of their ``links``, which the result replaces by three counts.

    The support of a pair of ids is the number of texts in which it is linked.
    ``n_links`` counts a text's links, ``n_best`` those whose pair has the
    highest support of its first id, and ``count_sum`` adds up their support.
    """
    texts = with_row_key(aligned)
    links = texts.select(ROW_KEY, F.inline("links"))
    support = links.groupBy("a", "b").agg(F.count("*").alias("support"))
    pairs = write_table(support.withColumn("best", F.col("support") == F.max("support").over(Window.partitionBy("a"))),
                        run_dir(aligned.sparkSession, "linked-ids"))
    if pairs.count() <= BROADCAST_ROWS:
        pairs = F.broadcast(pairs)
    weighed = links.join(pairs, ["a", "b"]).groupBy(ROW_KEY).agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("support")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return texts.join(weighed, ROW_KEY, "left").select(
        *[texts[c] for c in aligned.columns if c not in ("links", ROW_KEY)],
        *[F.coalesce(c, none).alias(c) for c in ("n_links", "n_best", "count_sum")])

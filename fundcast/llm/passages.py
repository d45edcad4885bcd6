"""Repeated passages: content-defined chunks of every text, de-duplicated by digest.

A gear hash rolls over the text; a chunk ends where its value is the smallest
within ``REACH`` bytes on both sides.  That depends on nearby bytes only, so a
passage is cut in the same places wherever it stands, and text inserted before
it moves no cut inside it.  Chunks then end at whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundcast.runtime import ROW_KEY, run_dir, whole_rows, with_row_key, write_table

#: One random 16-bit value per byte; the gear hash then covers the last 16 bytes.
GEAR = np.array([xxhash.xxh64_intdigest(bytes([b])) & 0xFFFF for b in range(256)], np.uint16)
REACH = 24


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash ``h = (h << 1) + GEAR[byte]`` after every byte, for all bytes at once."""
    hashes = GEAR[data]
    for step in (1, 2, 4, 8):
        earlier = hashes[:-step] << np.uint16(step)
        hashes[step:] += earlier
    return hashes


def chunk_words(text: bytes) -> tuple[list[int], list[int]]:
    """Digest and first word (from 0) of every chunk of a text whose words are joined by single spaces."""
    if not text:
        return [], []
    data = np.frombuffer(text, np.uint8)
    starts = np.concatenate(([0], np.flatnonzero(data == 32) + 1))
    cuts = np.zeros(0, np.int64)
    if len(data) > 2 * REACH:
        hashes = gear_hashes(data)
        lowest, width = hashes, 1
        while 2 * width <= 2 * REACH + 1:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        rest = 2 * REACH + 1 - width
        lowest = np.minimum(lowest[:len(lowest) - rest], lowest[rest:])
        cuts = np.flatnonzero(hashes[REACH:REACH + len(lowest)] == lowest) + REACH
    words = np.unique(np.concatenate(([0], np.searchsorted(starts, cuts, side="right"))))
    words = words[words < len(starts)]
    begins = starts[words].tolist()
    ends = [b - 1 for b in begins[1:]] + [len(text)]
    return [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(begins, ends)], words.tolist()


def _chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, firsts, counts = [], [], []
        for text in batch["text"]:
            words = (text.as_py() or b"").split()
            found, first = chunk_words(b" ".join(words))
            digests.append(np.array(found, np.uint64).view(np.int64))
            firsts.append(np.array(first, np.int32))
            counts.append(len(words))
        yield pa.RecordBatch.from_arrays(
            [batch["key"], batch["id"], pa.array(digests, pa.list_(pa.int64())), pa.array(firsts, pa.list_(pa.int32())), pa.array(counts, pa.int32())],
            ["key", "id", "digests", "firsts", "n_words"])


def _passages(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """``repeated_passages`` with the key of their row; its number in the table where ``docs`` has no row keys."""
    key = F.col(ROW_KEY) if ROW_KEY in docs.columns else F.monotonically_increasing_id()
    texts = docs.select(key.alias("key"), F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    chunks = write_table(texts.mapInArrow(_chunk, f"key long, id {texts.schema['id'].dataType.simpleString()}, digests array<long>,"
                                          " firsts array<int>, n_words int"), run_dir(docs.sparkSession, "chunks"))
    # Rows without an id come last.
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key", "chunk")
    each = chunks.select("key", "id", F.posexplode("digests").alias("chunk", "digest"))
    repeated = write_table(each.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("kept")).where("n > 1").drop("n"),
                           run_dir(docs.sparkSession, "repeated-chunks"))
    again = each.drop("id").join(repeated, "digest").where("key != kept.key OR chunk != kept.chunk")
    in_text = Window.partitionBy("key").orderBy("chunk")
    runs = again.withColumn("run", F.col("chunk") - F.row_number().over(in_text)).groupBy("key", "run").agg(
        F.min("chunk").alias("first"), F.max("chunk").alias("last"), F.min("kept.id").alias("kept_id"))
    placed = runs.join(chunks.select("key", "id", "firsts", "n_words"), "key").select(
        "key", "id", "kept_id", F.get("firsts", "first").alias("first_word"),
        F.coalesce(F.get("firsts", F.col("last") + 1), "n_words").alias("end_word"))
    return placed.where(F.col("end_word") - F.col("first_word") >= min_words)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20) -> DataFrame:
    """Passages that occur earlier in the corpus: one row per document and run of chunks seen before.

    ``first_word`` and ``end_word`` (exclusive) bound the run.  ``kept_id`` is
    the smallest id of a document that holds a chunk of it first; that
    occurrence is not listed.  Chunks end inside a passage, so a run is up to
    some twenty words shorter than the text it shares; runs under ``min_words``
    are left alone.  NULL and blank texts have no passages.

    Documents are compared row by row: of one that is stored twice, or of two
    that share an id, the row that comes later repeats the other.  Rows without
    an id come after all others.
    """
    return _passages(docs, id_col, text_col, min_words).select(F.col("id").alias(id_col), "first_word", "end_word", "kept_id")


@F.pandas_udf(StringType())
def _cut_words(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    def cut(text: str, starts, ends) -> str:
        words = text.encode().split()
        drop = np.zeros(len(words) + 1, np.int64)
        np.add.at(drop, starts, 1)
        np.add.at(drop, ends, -1)
        return b" ".join(w for w, d in zip(words, np.cumsum(drop)) if not d).decode()
    return pd.Series([t if a is None else cut(t, a, b) for t, a, b in zip(text, starts, ends)])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20) -> DataFrame:
    """The documents with each passage kept in its first place only; changed texts have single spaces between words."""
    rows = with_row_key(docs)
    spans = _passages(rows, id_col, text_col, min_words).groupBy(F.col("key").alias(ROW_KEY)).agg(
        F.collect_list("first_word").alias("starts"), F.collect_list("end_word").alias("ends"))
    joined = whole_rows(rows, docs.columns).join(spans, ROW_KEY, "left")
    text = F.when(F.col("starts").isNull(), F.col("row")[text_col]).otherwise(_cut_words(F.col("row")[text_col], "starts", "ends"))
    return joined.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])

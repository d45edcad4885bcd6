"""Training sequences of fixed length, packed from tokenised texts by hierarchical best fit.

Every task tokenises its share of the texts and packs the pieces by best fit,
longest first.  Sequences that come out nearly full are final.  Of the others,
the emptiest go up a tree of nodes, each a group of tasks: there a whole
sequence is one item, and best fit puts sequences into each other.  After best
fit no two sequences that are each over half full fit together, so a node
needs to pass on few of them, whatever the size of the corpus.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.vocabularies import byte_bpe
from fundcast.runtime import run_dir, write_table

#: Tokens that a task packs at once; bounds its memory.
PACKED_AT_ONCE = 1 << 23
#: Sequences that a node passes on, and nodes that meet in one of the next level.
PASSED_ON, FAN_IN = 256, 64
#: Moved sequences up to which their table is broadcast (some 50 MB).
BROADCAST_ROWS = 1_000_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items, longest first, each into the bin that it leaves the least room in.

    Returns the bin and the offset of every item, and the length packed in every bin.
    """
    bins, offsets, packed = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            at, room = len(packed), capacity
            packed.append(0)
        bins[item], offsets[item] = at, packed[at]
        packed[at] += length
        with_room[room - length].append(at)
        rooms |= 1 << room - length
    return bins, offsets, np.array(packed, np.int64)


def _pieces(ids: list[int], capacity: int) -> Iterator[tuple[int, int, int]]:
    """Number, start and length of the pieces of a text: the first takes what whole pieces leave."""
    end = len(ids) % capacity or capacity
    start, piece = 0, 0
    while start < len(ids):
        yield piece, start, min(end, len(ids)) - start
        start, end, piece = end, end + capacity, piece + 1


def pack_texts(docs: DataFrame, capacity: int = 2048, end_id: int = 0, tokenizer: str | None = None,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a text, with its place in a sequence of at most ``capacity`` tokens.

    A text is its ids in the byte-level BPE file ``tokenizer``, then ``end_id``;
    only a text longer than a sequence is cut.  ``ids`` holds a piece's ids as
    little-endian unsigned 32-bit numbers.  ``start`` counts the text's ids
    before the piece, ``offset`` the sequence's tokens before it.  A sequence's
    pieces leave no gaps.  NULL and empty texts consist of ``end_id`` alone;
    repeated rows and rows without an id are packed like any other.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, node = byte_bpe(tokenizer).encode, TaskContext.get().partitionId()
        held, tokens, first = [], 0, node << 32

        def emit() -> Iterator[pa.RecordBatch]:
            nonlocal held, tokens, first
            bins, offsets, packed = best_fit(np.array([len(h[3]) // 4 for h in held], np.int64), capacity)
            rising = [b for b in np.argsort(packed, kind="stable")[:PASSED_ON].tolist() if packed[b] < capacity]
            fill = np.zeros(len(packed), np.int64)
            fill[rising] = packed[rising]
            for i in range(0, len(held), 4096):
                ids, piece, start, data = zip(*held[i:i + 4096])
                at, offset = bins[i:i + 4096], offsets[i:i + 4096]
                rises = np.where(offset == 0, fill[at], 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, id_type), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(d) // 4 for d in data], pa.int64()), pa.array(data, pa.binary()),
                     pa.array(at + first), pa.array(offset), pa.array(rises, mask=rises == 0), pa.array([node] * len(ids), pa.int64())],
                    ["id", "piece", "start", "length", "ids", "sequence_id", "offset", "rising", "node"])
            held, tokens, first = [], 0, first + len(packed)

        for batch in batches:
            id_type = batch["id"].type
            for key, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = [*encode((text.as_py() or b"").decode(errors="replace")), end_id]
                data = array("I", ids).tobytes()
                held += [(key, piece, start, data[4 * start:4 * (start + length)]) for piece, start, length in _pieces(ids, capacity)]
                tokens += len(ids)
                if tokens >= PACKED_AT_ONCE:
                    yield from emit()
        if held:
            yield from emit()

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = (f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary, "
              "sequence_id long, offset long, rising long, node long")
    out = run_dir(docs.sparkSession, "packed")
    packed = write_table(texts.mapInArrow(pack, schema), f"{out}/pieces")
    moves = _merge_sequences(packed.where("rising IS NOT NULL").select("node", "sequence_id", F.col("rising").alias("length")), capacity, out)
    if moves.count() <= BROADCAST_ROWS:
        moves = F.broadcast(moves)
    return packed.join(moves, "sequence_id", "left").select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids", F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def _merge_sequences(rising: DataFrame, capacity: int, out: str) -> DataFrame:
    """Where whole sequences move: ``sequence_id``, the sequence ``into`` which it goes and the ``shift`` of its pieces there."""
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "sequence_id"], ascending=[False, True], ignore_index=True)
        bins, offsets, packed = best_fit(group["length"].to_numpy(), capacity)
        homes = group["sequence_id"].to_numpy()[np.unique(bins, return_index=True)[1]]
        passed = np.zeros(len(packed), bool)
        passed[np.argsort(packed, kind="stable")[:PASSED_ON]] = True
        return group.assign(into=homes[bins], shift=offsets, length=np.where((offsets == 0) & passed[bins], packed[bins], 0))

    moves = None
    nodes, level = (rising.agg(F.max("node")).first()[0] or 0) + 1, 0
    while level == 0 or nodes > 1:
        nodes, level = -(-nodes // FAN_IN), level + 1
        fitted = write_table(rising.withColumn("node", F.expr(f"node div {FAN_IN}")).groupBy("node").applyInPandas(
            fit, "node long, sequence_id long, length long, into long, shift long"), f"{out}/level-{level}")
        rising = fitted.where("length > 0").select("node", "sequence_id", "length")
        new = fitted.where("into != sequence_id").select("sequence_id", "into", "shift")
        if moves is None:
            moves = new
        else:
            later = new.select(F.col("sequence_id").alias("into"), F.col("into").alias("last"), F.col("shift").alias("more"))
            moves = moves.join(later, "into", "left").select(
                "sequence_id", F.coalesce("last", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")
            ).union(new)
    return write_table(moves, f"{out}/moves")

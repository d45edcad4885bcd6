"""Vector compression: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are trained by Lloyd's rounds over parts that stay where their entry
lives.  The parts of all vectors are laid out by (position, entry, salt); each
such owner sums up the members it holds, from which the entries move.  In the
next round every owner looks at its own members again, and only parts whose
nearest entry has changed are shuffled to their new owner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.runtime import run_dir, write_table

#: Components become whole steps of 1 / SCALE, no more than LIMIT of them either way, so that sums of squares stay exact.
SCALE, LIMIT = 256, 1 << 26
#: Members of an owner, roughly; a popular entry is salted over several owners.
MEMBERS = 1 << 16


def usable_vectors(vectors: DataFrame, parts: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector has no NULL or non-finite component and the most common length that ``parts`` divide."""
    vector = F.col(vector_col)
    sound = vectors.where(vector.isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    sizes = sound.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sound.where(F.size(vector) == (sizes["size"] if sizes else 0))


def steps(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as whole numbers: (vector, part, place in the part)."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return values.clip(-LIMIT, LIMIT).astype(np.int64).reshape(len(column), parts, -1)


def nearest(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each member, ties to the lower index, and the squared distance to it."""
    if max(np.abs(members).max(initial=0), np.abs(entries).max(initial=0)) < 1 << 20:  # exact, and faster, as floats
        members, entries = members.astype(np.float64), entries.astype(np.float64)
    codes = ((entries * entries).sum(axis=1) - 2 * (members @ entries.T)).argmin(axis=1)
    return codes, ((members - entries[codes]) ** 2).sum(axis=1).astype(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel(), pa.int32()))


def train_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Codebooks (part, entry, place in the part) of ``usable_vectors``.

    They start as the parts of the vectors with the smallest ids.  Each round
    assigns every part to its nearest entry, then moves each entry to its
    members' mean, rounded down; unused entries stay.  With fewer vectors than
    ``entries``, codebooks have one entry per vector; without any, none.
    """
    table = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    seeds = table.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).toArrow()["vector"].combine_chunks()
    if not len(seeds):
        return np.zeros((parts, 0, 0), np.int64)
    books = steps(seeds, parts).transpose(1, 0, 2)
    salts = table.count() // MEMBERS + 1
    owner, out = ["position", "entry", "salt"], run_dir(vectors.sparkSession, "codebooks")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = steps(batch["vector"], parts)
            for position, book in enumerate(books):
                codes = nearest(members[:, position], book)[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(codes), position), pa.int32()), pa.array(codes, pa.int32()), _lists(members[:, position])],
                    ["position", "entry", "part"])

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, before = batch["position"].to_numpy(), batch["entry"].to_numpy()
            members, codes = batch["part"].flatten().to_numpy().astype(np.int64).reshape(len(before), -1), before.copy()
            for position in np.unique(positions):
                here = positions == position
                codes[here] = nearest(members[here], books[position])[0]
            yield pa.RecordBatch.from_arrays([batch["position"], pa.array(codes), batch["salt"], batch["part"], pa.array(codes != before)],
                                             ["position", "entry", "salt", "part", "moved"])

    resident = None
    for turn in range(rounds):
        if resident is None:
            parted = table.select("vector").mapInArrow(assign, "position int, entry int, part array<int>")
            moving = parted.withColumn("salt", (F.monotonically_increasing_id() % salts).cast("int"))
            resident = write_table(moving.repartition(*owner), f"{out}/{turn}")
        else:
            seen = write_table(resident.mapInArrow(reassign, "position int, entry int, salt int, part array<int>, moved boolean"),
                               f"{out}/{turn}-seen")
            moved = write_table(seen.where("moved").drop("moved").repartition(*owner), f"{out}/{turn}-moved")
            resident = seen.where("NOT moved").drop("moved").unionByName(moved)
        sums = [F.sum(F.get("part", F.lit(i))).alias(f"s{i}") for i in range(books.shape[2])]
        books = books.copy()
        for position, entry, members, *total in resident.groupBy("position", "entry").agg(F.count("*"), *sums).collect():
            books[position, entry] = [t // members for t in total]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, keep: list[Column | str],
                   vector_col: str = "embedding") -> DataFrame:
    """The columns ``keep`` of ``usable_vectors``, each vector's ``codes`` (one byte a part) and the squared ``error`` in steps."""
    kept = vectors.select(*keep)
    names = kept.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = steps(batch.column(len(names)), len(books))
            found = [nearest(members[:, position], book) for position, book in enumerate(books)]
            codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(error for _, error in found))],
                [*names, "codes", "error"])

    schema = kept.schema.add("codes", "binary").add("error", "long")
    return vectors.select(*keep, F.col(vector_col)).mapInArrow(encode, schema)

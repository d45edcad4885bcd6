"""URL filters: a sorted sweep over URLs and rules keyed by reversed host.

With its labels reversed, a host and all its subdomains are one interval of
keys (``com.example.`` up to ``com.example0``).  URLs and rules are cut into the
same key ranges, each rule going to every range that it reaches into, and are
sorted.  One pass per range then keeps the rules around the current key on a
stack.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
NO_RULE = (-1, -1, None, None)
_OUT = [("id", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string())]


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty for NULL or no ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url",
               sample: int = 20000) -> DataFrame:
    """One row per page: ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains where the URL's path starts with the rule's.  Of rules of one
    length the longer host wins, of equal rules ``block``.  Pages without a
    fitting rule get ``default`` and a NULL rule.  The key ranges are laid by
    about ``sample`` URLs; that changes how even they are, not the result.
    """
    spark = pages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = urls.withColumn("reversed", reversed_host(F.col("host")))
    # The id spreads equal URLs over ranges; it stands after all that rules look at.
    urls = urls.withColumn("key", F.concat("reversed", F.lit("/"), "path", F.lit("\0"), F.coalesce(F.col("id").cast("string"), F.lit(""))))
    share = min(1.0, sample / max(pages.count(), 1))
    keys = sorted(r.key for r in urls.select("key").sample(share, seed=1).collect())
    borders = keys[len(keys) // parts::max(1, len(keys) // parts)][:parts - 1]
    bounds = np.array(borders, object)

    @F.pandas_udf(IntegerType())
    def key_range(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(object), side="right"), dtype="int32")

    known = rules.where("host is not null").select(
        F.lit(None).cast("long").alias("id"), F.translate("host", UPPER, LOWER).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"), "verdict").withColumn("reversed", reversed_host(F.col("host")))
    first, last = key_range(F.concat("reversed", F.lit("."))), key_range(F.concat("reversed", F.lit("0")))
    placed = known.withColumn("first", first).withColumn("last", last).select(
        "id", "host", "path", "reversed", F.concat("reversed", F.lit(".")).alias("key"), "verdict",
        F.explode(F.sequence("first", "last")).alias("range"))
    both = urls.withColumn("verdict", F.lit(None).cast("string")).withColumn("range", key_range(F.col("key"))).unionByName(placed)
    ordered = both.withColumn("is_url", F.col("verdict").isNull()).repartitionById(parts, F.col("range")).sortWithinPartitions(
        F.col("key"), F.col("is_url"), F.col("verdict"))
    judged = ordered.select("id", "host", "path", "reversed", "verdict").mapInArrow(
        _sweeper(default), "id long, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_col)


def _sweeper(default: str):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, dict[str, str], str, list[int]]] = []  # reversed host, verdicts by path, host, lengths of the paths
        for batch in batches:
            rows = []
            for id_, host, path, key, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                while stack and not (key == stack[-1][0] or key.startswith(stack[-1][0] + ".")):
                    stack.pop()
                if verdict is None:
                    best = max((_longest(frame, path) for frame in stack), key=lambda r: r[:2], default=NO_RULE)
                    rows.append((id_, host, path, best[2], best[3] or default))
                else:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}, host, []))
                    stack[-1][1][path] = verdict
                    at = bisect_left(lengths := stack[-1][3], len(path))
                    if lengths[at:at + 1] != [len(path)]:
                        lengths.insert(at, len(path))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(_OUT)], [n for n, _ in _OUT])
    return sweep


def _longest(frame: tuple[str, dict[str, str], str, list[int]], path: str) -> tuple[int, int, str | None, str | None]:
    """The rule of one host with the longest start of ``path``, as (length, host length, rule, verdict)."""
    _, verdicts, host, lengths = frame
    for size in reversed(lengths[:bisect_right(lengths, len(path))]):
        if (verdict := verdicts.get(path[:size])) is not None:
            return len(host) + size, len(host), host + path[:size], verdict
    return NO_RULE

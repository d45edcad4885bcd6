"""Benchmark decontamination: find passages of test items in training texts with a suffix automaton.

The normalised words of the test items form a generalised suffix automaton, in
which a text is read word by word while the length of its longest match is kept.
Item sets larger than one automaton should hold are dealt to several, each read
in a pass of its own, so what is sent to executors stays bounded.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fundcast.runtime import ROW_KEY, run_dir, whole_rows, with_row_key, write_table

#: Words are runs of ASCII letters and digits and of any character beyond ASCII; matched on lower-cased UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MATCH = StructType([StructField("n_words", LongType()), StructField("starts", ArrayType(LongType())),
                     StructField("ends", ArrayType(LongType())), StructField("items", ArrayType(StringType()))])


def normal_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text after lower-casing A-Z; none for NULL."""
    return _WORD.findall(text.lower()) if text else []


class SuffixAutomaton:
    """Every word sequence of the items, with the items that hold each sequence of ``window`` words.

    An item of fewer words counts as one window of its own length.  Most states
    have one word that follows, so it is kept in flat arrays and only further
    ones in ``more``; an automaton takes some 15 bytes of memory for each of text.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int) -> None:
        self.ids: dict[bytes, int] = {}
        self.word, self.to, self.more = array("i", [-1]), array("i", [-1]), {}
        self.link, self.length = array("i", [-1]), array("i", [0])
        texts = [(item, array("i", [self.ids.setdefault(w, len(self.ids)) for w in normal_words(text)])) for item, text in items]
        texts = [(item, words) for item, words in texts if words]
        self.shortest = min([window, *(len(words) for _, words in texts)])
        for _, words in texts:
            at = 0
            for word in words:
                at = self._extend(at, word)
        #: The windows that end in state s are those from ``first[s]`` to ``first[s + 1]``, with their lengths and items.
        self.items, ends = [item for item, _ in texts], array("i")
        for number, (_, words) in enumerate(texts):
            at, size = 0, min(window, len(words))
            for i, word in enumerate(words):
                at = self._next(at, word)
                if i + 1 >= size:
                    ends.extend((self._suffix(at, size), size, number))
        windows = np.unique(np.frombuffer(ends, np.intc).reshape(-1, 3), axis=0) if ends else np.zeros((0, 3), np.intc)
        first = np.searchsorted(windows[:, 0], np.arange(len(self.link) + 1))
        self.first, self.sizes, self.owners = (array("i", c.astype(np.intc).tobytes()) for c in (first, windows[:, 1], windows[:, 2]))

    def _next(self, state: int, word: int) -> int:
        """The state that ``word`` leads to; -1 if none."""
        return self.to[state] if self.word[state] == word else self.more.get(state, {}).get(word, -1)

    def _connect(self, state: int, word: int, to: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.to[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _extend(self, last: int, word: int) -> int:
        """The state of the item's words so far plus ``word``; states are split where their sequences part."""
        known = self._next(last, word)
        if known != -1:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(0, self.length[last] + 1)
        while last != -1 and (known := self._next(last, word)) == -1:
            self._connect(last, word, new)
            last = self.link[last]
        if last != -1:
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, link: int, length: int) -> int:
        for column, value in ((self.word, -1), (self.to, -1), (self.link, link), (self.length, length)):
            column.append(value)
        return len(self.link) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        copy = self._state(self.link[known], self.length[last] + 1)
        self.word[copy], self.to[copy] = self.word[known], self.to[known]
        if known in self.more:
            self.more[copy] = dict(self.more[known])
        self.link[known] = copy
        while last != -1 and self._next(last, word) == known:
            self._connect(last, word, copy)
            last = self.link[last]
        return copy

    def _suffix(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def match(self, text: bytes | None) -> tuple[int, list[int], list[int], list[str]]:
        """Number of words, the disjoint word spans covered by windows (starts, ends) and the items they come from."""
        words = normal_words(text)
        known = np.fromiter((self.ids.get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], known >= 0, [0]))))
        starts, ends, items = [], [], set()
        for first, stop in edges.reshape(-1, 2).tolist():
            if stop - first >= self.shortest:
                self._read(known[first:stop].tolist(), first, starts, ends, items)
        return len(words), starts, ends, sorted(i for i in items if i is not None)

    def _read(self, words: list[int], offset: int, starts: list[int], ends: list[int], items: set) -> None:
        follows, to, more, link, first = self.word, self.to, self.more, self.link, self.first
        state = length = 0
        for i, word in enumerate(words, offset + 1):
            while (after := to[state] if follows[state] == word else more[state].get(word, -1) if state in more else -1) == -1 and state:
                state = link[state]
                length = self.length[state]
            if after != -1:
                state, length = after, length + 1
            if length < self.shortest:
                continue
            at = state
            while at > 0:
                for k in range(first[at], first[at + 1]):
                    if (size := self.sizes[k]) <= length:
                        items.add(self.items[self.owners[k]])
                        start = i - size
                        while starts and ends[-1] >= start:
                            start = min(start, starts.pop())
                            ends.pop()
                        starts.append(start)
                        ends.append(i)
                at = link[at]


def _matcher(automaton) -> object:
    @F.pandas_udf(_MATCH)
    def match(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([automaton.value.match(t) for t in text], columns=_MATCH.names)
    return match


def find_test_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", window: int = 10, automaton_bytes: int = 32 << 20) -> DataFrame:
    """One row per document: ``n_words``, the word spans that occur in test items and those items' ids as strings.

    ``starts`` and ``ends`` are disjoint and in order.  NULL texts have no
    words; an item without an id still marks words but is not listed.
    ``automaton_bytes`` bounds the text that one automaton is built from.
    """
    spark = docs.sparkSession
    texts = items.select(F.col(item_col).cast("string").alias("item"), F.col("text").cast("binary").alias("text")).where(
        "text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-size * 5 // (4 * automaton_bytes)) or 1
    # Only parts found in several passes must be told apart by row.
    docs, key = (with_row_key(docs), [F.col(ROW_KEY).alias("_key")]) if shards > 1 else (docs, [])
    passes = []
    for shard in range(shards):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard).collect()
        automaton = spark.sparkContext.broadcast(SuffixAutomaton([(r.item, bytes(r.text)) for r in part], window))
        found = docs.select(*key, F.col(id_col), _matcher(automaton)(F.col(text_col).cast("binary")).alias("m"))
        passes.append(found.select(*found.columns[:-1], "m.*"))
    if shards == 1:
        return passes[0]
    out = run_dir(spark, "test-items")
    for shard, found in enumerate(passes):
        found.write.parquet(f"{out}/shard={shard}")
    both = spark.read.parquet(out).groupBy("_key", id_col).agg(
        F.first("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list(F.arrays_zip("starts", "ends")))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    merged = F.expr("""aggregate(spans, cast(array() as array<struct<starts: bigint, ends: bigint>>), (done, s) ->
        if(size(done) > 0 and s.starts <= element_at(done, -1).ends,
           concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).starts as starts,
                  greatest(element_at(done, -1).ends, s.ends) as ends))), concat(done, array(s))))""")
    return both.withColumn("spans", merged).select(id_col, "n_words", "spans.starts", "spans.ends", "items")


def hit_words(starts: Column, ends: Column) -> Column:
    """Words covered by disjoint spans."""
    total = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda s, x: s + x)
    return total(ends) - total(starts)


@F.pandas_udf(StringType())
def _without_words(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    def cut(text: str, starts, ends) -> str:
        data, kept, at = text.encode(), [], 0
        places = [m.span() for m in _WORD.finditer(data.lower())]
        for a, b in zip(starts, ends):
            kept.append(data[at:places[a][0]])
            at = places[b - 1][1]
        return b"".join([*kept, data[at:]]).decode()
    return pd.Series([cut(*row) for row in zip(text, starts, ends)])


def remove_test_items(docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = 10,
                      max_coverage: float = 0.5) -> DataFrame:
    """The documents without the passages of test items; those covered by more than ``max_coverage`` are dropped.

    Other documents and columns stay as they are, NULL texts included.
    """
    columns, docs = docs.columns, with_row_key(docs)
    found = find_test_items(docs, items, ROW_KEY, text_col, window=window)
    hits = write_table(found.where(F.size("starts") > 0).select(
        ROW_KEY, "starts", "ends", (hit_words(F.col("starts"), F.col("ends")) / F.col("n_words")).alias("share")),
        run_dir(docs.sparkSession, "test-item-spans"))
    joined = whole_rows(docs, columns).join(hits, ROW_KEY, "left").where(F.coalesce("share", F.lit(0.0)) <= max_coverage)
    text, none = F.col("row")[text_col], F.array().cast("array<bigint>")
    clean = F.when(F.col("share").isNull(), text).otherwise(
        _without_words(F.coalesce(text, F.lit("")), F.coalesce("starts", none), F.coalesce("ends", none)))
    return joined.select(*[(clean if c == text_col else F.col("row")[c]).alias(c) for c in columns])

"""Personal data: find identifiers in texts, and the words beside them that give them away.

Identifiers (addresses, card and phone numbers) are found by pattern.  How much
a word of the same document discloses of one is taken from the corpus: the
pointwise mutual information of word and identifier as a share of the
identifier's own information, 1 where the word occurs with it alone.  Words
above a threshold are generalised, above a higher one removed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.runtime import ROW_KEY, run_dir, whole_rows, with_row_key, write_table

_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_LUHN = """aggregate(sequence(1, length(digits)), 0, (s, i) -> s + if((length(digits) - i) % 2 = 0,
    cast(substring(digits, i, 1) as int), (2 * cast(substring(digits, i, 1) as int) - if(substring(digits, i, 1) > '4', 9, 0)))) % 10 = 0"""
_DIGITS = "regexp_replace(x.value, '[^0-9]', '')"


@dataclass(frozen=True)
class Kind:
    """A kind of identifier: what a text must contain, its pattern, and what a match ``x`` must fulfil.

    The patterns start only where a run of their characters starts and never
    give characters back, so they take linear time on any text.
    """

    name: str
    needs: str
    pattern: str
    holds: str


KINDS = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", rf"x.value rlike r'^{_PART}(?:\.{_PART}){{3}}$'"),
    Kind("card", "", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", _LUHN.replace("digits", _DIGITS)),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) between 8 and 15"),
]
TERM = r"\p{L}++"
SPAN = "struct<start: int, end: int, value: string>"


@dataclass(frozen=True)
class Disclosure:
    """Which words give an identifier away.

    A word counts once it has shared ``contexts`` different texts with the
    identifier, or stood within ``reach`` characters of it in as many different
    surroundings.
    """

    reach: int = 80
    contexts: int = 3
    generalise_from: float = 0.8
    remove_from: float = 0.95


def matches(text: Column, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Every match of ``pattern`` in ``text``, or those whose value ``keep`` accepts, with its place in characters, end exclusive.

    The text between matches gives the places.
    """
    def part(pair: Column) -> Column:
        start = F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))
        return F.struct(end.alias("size"), (F.when(keep(pair["value"]), span).otherwise(nothing) if keep else span).alias("spans"))

    def append(done: Column, more: Column) -> Column:
        moved = F.transform(more["spans"], lambda s: F.struct(
            (s["start"] + done["size"]).alias("start"), (s["end"] + done["size"]).alias("end"), s["value"].alias("value")))
        return F.struct((done["size"] + more["size"]).alias("size"), F.concat(done["spans"], moved).alias("spans"))

    nothing = F.array().cast(f"array<{SPAN}>")
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = _bound(found, lambda f: F.arrays_zip(f.alias("value"), F.slice(gaps, 1, F.size(f)).alias("gap")))
    return _joined(F.transform(pairs, part), F.struct(F.lit(0).alias("size"), nothing.alias("spans")), append)["spans"]


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` reduced to id and text, with the matches of each kind in a column of its name. NULL texts are empty."""
    found = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    for kind in KINDS:
        spans = F.when(F.col("text").contains(kind.needs) & F.col("text").rlike(kind.pattern), matches(F.col("text"), kind.pattern))
        found = found.withColumn(kind.name, F.coalesce(spans, F.array().cast(f"array<{SPAN}>")))
    return found.select(id_col, "text", *[F.expr(f"filter({k.name}, x -> {k.holds})").alias(k.name) for k in KINDS])


def _terms(text: Column) -> Column:
    """The different words of ``text``, in lower case."""
    return F.array_remove(F.array_distinct(F.transform(F.split(text, r"[^\p{L}]+"), lambda w: F.lower(w))), "")


def _named(kind: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit(f"{kind}:"), s["value"]).alias("label"))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rule: Disclosure = Disclosure()) -> DataFrame:
    """One row per document: the spans of each kind of identifier, and ``term``, the words anywhere in it that disclose one.

    Each term has its ``disclosure``.  Words inside identifiers are no terms.
    """
    out = run_dir(docs.sparkSession, "personal")
    kinds = [k.name for k in KINDS]
    spans = F.array_sort(F.concat(*[F.transform(k, _named(k)) for k in kinds]))
    start = lambda s: F.greatest(s["start"] - rule.reach, F.lit(0))
    size = lambda s: s["end"] + rule.reach - start(s)
    # Words that the ends of the surroundings may have cut are left out.
    inner = lambda s, d: F.regexp_replace(F.regexp_replace(
        _piece(d["bare"], start(s), size(s)), F.when(start(s) > 0, r"^\p{L}+").otherwise("^$"), F.lit("")),
        F.when(s["end"] + rule.reach < d["size"], r"\p{L}+$").otherwise("^$"), F.lit(""))
    cut = F.struct(_cut(F.col("text")).alias("text"), _cut(F.col("bare")).alias("bare"), F.char_length("text").alias("size"))
    mentions = _bound(cut, lambda d: F.transform("all", lambda s: F.struct(
        s["label"].alias("identifier"), F.xxhash64(_piece(d["text"], start(s), size(s))).alias("place"), _terms(inner(s, d)).alias("near"))))
    # Identifiers are blanked out, so that the other words keep their places.
    bare = _replaced("text", "disjoint", lambda s: F.repeat(F.lit(" "), s["end"] - s["start"]))
    found = write_table(
        find_identifiers(docs, id_col, text_col).withColumn("all", spans).withColumn("disjoint", _disjoint(F.col("all")))
        .withColumn("bare", F.when(F.size("all") > 0, bare)).select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), *kinds, "bare", F.xxhash64("text").alias("copy"),
            F.when(F.size("all") > 0, mentions).otherwise(F.array()).alias("mentions")), f"{out}/identifiers")
    holders = found.select("row", F.explode(F.array_distinct("mentions.identifier")).alias("identifier"))
    telling = write_table(telling_terms(docs, found, holders, text_col, rule), f"{out}/telling")
    by_identifier = telling.groupBy("identifier").agg(F.collect_list(F.struct("term", "disclosure")).alias("telling"))
    told = holders.join(by_identifier, "identifier").groupBy("row").agg(F.flatten(F.collect_list("telling")).alias("telling"))
    present = found.select("row", "bare").join(told, "row").withColumn(
        "present", F.array_intersect(_terms(F.col("bare")), F.col("telling.term")))
    placed = present.where(F.size("present") > 0).select("row", "telling", matches(
        F.col("bare"), TERM, lambda w: F.array_contains("present", F.lower(w))).alias("words"))
    terms = placed.select(F.col("row").alias("_row"), F.expr("""transform(transform(words, w -> struct(w.start, w.end, lower(w.value) as value)),
        w -> struct(w.start, w.end, w.value, array_max(transform(filter(telling, t -> t.term = w.value), t -> t.disclosure)) as disclosure))
        """).alias("term"))
    kept = found.select("row", F.col("id").alias(id_col), *kinds)
    return kept.join(terms, kept["row"] == terms["_row"], "left").select(id_col, *kinds, F.coalesce(
        "term", F.array().cast("array<struct<start: int, end: int, value: string, disclosure: double>>")).alias("term"))


def telling_terms(docs: DataFrame, found: DataFrame, holders: DataFrame, text_col: str, rule: Disclosure) -> DataFrame:
    """``identifier``, ``term`` and ``disclosure`` of the pairs that reach ``generalise_from``, counted over whole documents.

    A word used in more than N^(1-g) * n^g of N documents cannot reach g for an
    identifier in n of them, so it is dropped before words and identifiers are paired.
    """
    out, documents = run_dir(docs.sparkSession, "telling"), float(found.count())
    mentions = found.select("row", "copy", F.explode("mentions").alias("m")).select("row", "copy", "m.*")
    most = F.pow(F.lit(documents), F.lit(1 - rule.generalise_from)) * F.pow("identified", F.lit(rule.generalise_from)) * (1 + 1e-9)
    identified = write_table(
        mentions.groupBy("identifier").agg(F.count_distinct("row").alias("identified"), F.count_distinct("copy").alias("copies"),
                                           F.count_distinct("place").alias("places"))
        .where(F.greatest("copies", "places") >= rule.contexts).select("identifier", "identified", most.alias("most")), f"{out}/identified")
    limit = identified.agg(F.max("most")).first()[0] or 0.0
    # Counted before the join: the join then sees each term once, however many documents use it.
    used = write_table(docs.select(F.explode(_terms(F.col(text_col))).alias("term")).groupBy("term").agg(F.count("*").alias("used"))
                       .where(F.col("used") <= limit), f"{out}/used")
    held = holders.join(identified, "identifier").groupBy("row").agg(F.collect_list(F.struct("identifier", "most")).alias("held"))
    words = found.select("row", "copy", "bare").join(held, "row").select("copy", "held", F.explode(_terms(F.col("bare"))).alias("term"))
    together = words.join(used, "term").select("term", "copy", F.explode(F.filter("held", lambda h: F.col("used") <= h["most"])).alias("h")).select(
        "h.identifier", "term", F.lit(1).alias("whole"), F.col("copy").alias("context"))
    near = mentions.join(identified, "identifier").select(
        "identifier", F.explode("near").alias("term"), F.lit(0).alias("whole"), F.col("place").alias("context"))
    contexts = together.union(near).groupBy("identifier", "term", "whole", "context").agg(F.sum("whole").alias("documents"))
    pairs = write_table(contexts.groupBy("identifier", "term").agg(
        F.sum("documents").alias("together"), F.sum("whole").alias("copies"), F.sum(1 - F.col("whole")).alias("places"))
        .where((F.col("together") > 0) & (F.greatest("copies", "places") >= rule.contexts)), f"{out}/pairs")
    own = F.log(documents / F.col("identified"))
    shared = F.log(documents * F.col("together") / (F.col("used") * F.col("identified")))
    return pairs.join(identified, "identifier").join(used, "term").select(
        "identifier", "term", F.when(own > 0, shared / own).otherwise(F.lit(0.0)).alias("disclosure")).where(
        F.col("disclosure") >= rule.generalise_from)


def sanitise(docs: DataFrame, text_col: str = "text", rule: Disclosure = Disclosure()) -> DataFrame:
    """The documents with identifiers replaced by their kind (``[EMAIL]``) and disclosing words generalised or removed.

    Texts without any, NULL ones included, and all other columns stay as they are.
    """
    columns, docs = docs.columns, with_row_key(docs)
    spans = personal_spans(docs, ROW_KEY, text_col, rule)
    labelled = [F.transform(k.name, _labelled(lambda s, label=f"[{k.name.upper()}]": F.lit(label))) for k in KINDS]
    words = F.transform("term", _labelled(lambda s: F.when(s["disclosure"] >= rule.remove_from, "").otherwise("[WORD]")))
    masks = write_table(
        spans.select(ROW_KEY, _disjoint(F.array_sort(F.concat(*labelled, words))).alias("mask"))
        .where(F.size("mask") > 0), run_dir(docs.sparkSession, "masks"))
    joined = whole_rows(docs, columns).join(masks, ROW_KEY, "left").withColumn("text", F.col("row")[text_col])
    clean = F.when(F.col("mask").isNull(), F.col("text")).otherwise(_replaced("text", "mask", lambda s: s["label"]))
    return joined.select(*[(clean if c == text_col else F.col("row")[c]).alias(c) for c in columns])


def _labelled(label: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), label(s).alias("label"))


def _replaced(text: str, spans: str, label: Callable[[Column], Column]) -> Column:
    """Column ``text`` with each of its sorted disjoint ``spans`` replaced by its ``label``."""
    def put_in(cut: Column) -> Column:
        end = lambda i: F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        pieces = F.transform(spans, lambda s, i: F.concat(_piece(cut, end(i), s["start"] - end(i)), label(s)))
        return F.concat(F.array_join(pieces, ""), _piece(cut, end(F.size(spans)), F.char_length(text)))
    return _bound(_cut(F.col(text)), put_in)


def _disjoint(spans: Column) -> Column:
    """Sorted ``spans`` (start, end, label) with those that overlap joined into one, which keeps the first label."""
    def append(done: Column, more: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        inside = F.filter(more, lambda s: s["start"] < last["end"])
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], F.array_max(inside["end"])).alias("end"), last["label"].alias("label"))
        return F.when(F.get(more, F.lit(0))["start"] < last["end"], F.concat(
            F.slice(done, 1, F.size(done) - 1), F.array(longer), F.slice(more, F.size(inside) + 1, F.size(more)))).otherwise(F.concat(done, more))
    return _joined(F.transform(spans, lambda s: F.array(s)), F.array().cast("array<struct<start: int, end: int, label: string>>"), append)


# Texts may hold very many matches.  The helpers below keep the work on them near linear.

def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _joined(parts: Column, none: Column, join: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """All ``parts`` joined by the associative ``join``: first within blocks, since every join copies what it has so far."""
    def blocks(p: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(p), F.lit(1)), F.lit(block))
        return F.transform(starts, lambda i: F.aggregate(F.slice(p, i, F.lit(block)), none, join))
    return F.aggregate(_bound(parts, blocks), none, join)


def _cut(text: Column) -> Column:
    """``text`` in pieces of 1024 characters: finding a place in a long string takes time for all that stands before it."""
    return F.regexp_extract_all(text, F.lit("(?s).{1,1024}"), F.lit(0))


def _piece(cut: Column, start: Column, size: Column) -> Column:
    """``size`` characters from ``start`` (from 0) of a text that was ``_cut``."""
    near = F.slice(cut, F.shiftright(start, 10) + 1, F.shiftright(size, 10) + 2)
    return F.substring(F.array_join(near, ""), start % 1024 + 1, size)

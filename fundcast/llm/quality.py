"""Quality rules kept as a ledger: measure and judge every text once, decide by policy afterwards.

``quality_ledger`` stores, per document, the measurements and one ``failures``
bit per rule.  A policy is a named, versioned bit mask over those rules, so
changing a policy, comparing two of them or asking what one rule costs reads
the ledger, never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.llm.words import words

MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A test on the measurements that a text fails where ``fails`` is true. ``bit`` never changes once stored."""

    bit: int
    name: str
    fails: str


RULES = [
    Rule(0, "few_words", "n_words < 50"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_words", "n_words > 1000000"),
    Rule(3, "short_words", "word_chars < 2 * n_words"),
    Rule(4, "long_words", "word_chars > 20 * n_words"),
    Rule(5, "symbols", "10 * n_symbols > n_words"),
    Rule(6, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
]

#: Policies by name and version: the rules that reject a document.
POLICIES = {
    ("base", 1): ["few_words", "repeated_words"],
    ("prose", 1): [r.name for r in RULES],
    # Length alone says nothing against a text.
    ("prose", 2): [r.name for r in RULES if r.name != "many_words"],
}


def policy_mask(policy: tuple[str, int]) -> int:
    """The failure bits that make ``policy`` reject a document."""
    return sum(1 << r.bit for r in RULES if r.name in POLICIES[policy])


def rejected_by(failures: Column, policy: tuple[str, int]) -> Column:
    return failures.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the measurements of every whole text.

    NULL and empty texts measure 0 throughout.  A repeated word stands in a
    three-word window that occurs at least twice in the text.  A repeated line
    holds a word and equals an earlier line.
    """
    split = docs.select(
        F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).select(id_col, "text", words(F.col("text")).alias("words"),
             F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = split.select(
        id_col, F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                    lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))).alias("hashes"))
    # One-row explosion: the optimizer moves filters on a measurement below plain projections, repeating those for it.
    return _count_repeats(windows).select(id_col, F.explode(F.array(F.struct(*MEASUREMENTS))).alias("m")).select(id_col, "m.*")


def _count_repeats(windows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words covered by window hashes that occur more than once.

    Sorting the hashes with their positions in the low bits brings equal windows
    together in a plain array of longs.  Neighbours that agree above the
    position bits are then compared by their full hashes.
    """
    sized = windows.withColumn("bits", F.expr("cast(ceil(log2(size(hashes) + 1)) as int)"))
    masks = sized.withColumn("low", F.expr("shiftleft(1L, bits) - 1")).withColumn("high", F.bitwise_not("low"))
    packed = masks.withColumn("packed", F.sort_array(F.transform(
        "hashes", lambda h, i: h.bitwiseAND(F.col("high")).bitwiseOR(i.cast("long")))))
    near = packed.withColumn("near", F.expr(
        "filter(packed, (x, j) -> shiftrightunsigned(x ^ get(packed, j - 1), bits) = 0"
        " or shiftrightunsigned(x ^ get(packed, j + 1), bits) = 0)"))
    starts = near.withColumn("near", F.transform("near", lambda x: x.bitwiseAND(F.col("low")).cast("int")))
    again = starts.withColumn("starts", F.expr(
        "filter(near, (p, j) -> get(hashes, p) = get(hashes, get(near, j - 1))"
        " or get(hashes, p) = get(hashes, get(near, j + 1)))"))
    covered = F.array_distinct(F.flatten(F.transform("starts", lambda p: F.array(p, p + 1, p + 2))))
    return again.withColumn("n_repeat_words", F.size(covered).cast("long"))


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its measurements and ``failures``, the bits of the rules it fails."""
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long") for r in RULES]
    return measure(docs, id_col, text_col).withColumn("failures", reduce(Column.bitwiseOR, bits))


def drop_rejected(docs: DataFrame, policy: tuple[str, int], text_col: str = "text") -> DataFrame:
    """The documents that ``policy`` accepts, with all their columns."""
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.col(text_col).alias("text"))
    return quality_ledger(whole, "document").where(~rejected_by(F.col("failures"), policy)).select("document.*")


def policy_ablation(ledger: DataFrame, policy: tuple[str, int]) -> DataFrame:
    """What each rule of ``policy`` does: documents it rejects, and those that no other rule would reject.

    The ledger shrinks to one row per distinct failure mask before rules are
    looked at, so the cost does not grow with the number of rules.
    """
    masks = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long")).alias("mask"))
             .agg(F.count("*").alias("n")))
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
                      for r in RULES if r.name in POLICIES[policy]])
    each = masks.select("mask", "n", F.explode(rules).alias("r")).select("mask", "n", "r.rule", "r.bit")
    hit = F.col("mask").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(hit & (F.bit_count("mask") == 1), F.col("n"))), F.lit(0)).alias("rejected_alone"))

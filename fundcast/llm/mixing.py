"""Mix sources to target weights: whole-number block quotas by highest quotients, then seeded block selection.

A corpus is seen as equal blocks of words.  Blocks go to sources, and within a
source to its shards, by the Sainte-Laguë method (the next block goes to the
highest ``weight / (2 * blocks + 1)``).  Each shard then takes its quota of
blocks from its documents in a seeded order, so shards are selected in
parallel and a rerun takes the same words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.llm.words import word_count
from fundcast.runtime import ROW_KEY, run_dir, whole_rows, with_row_key, write_table


@dataclass(frozen=True)
class Mix:
    """How to mix: ``weights`` repeat over the sources in code-point order, NULL last.

    ``epochs`` is the size of the mix as a share of the corpus, ``max_repeats``
    how often a source may be used up, ``block_words`` the greatest size of a
    block; blocks are smaller where the smallest source would get under 16.
    """

    weights: tuple[float, ...] = (3, 1, 2)
    epochs: float = 1.5
    max_repeats: int = 2
    block_words: int = 32
    seed: int = 7


def mix_sources(docs: DataFrame, mix: Mix = Mix(), id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``size``, ``source_size``, ``target`` (of its source), ``taken`` and how it is taken.

    ``taken`` words are ``copies`` whole copies plus the first ``extra_words``
    words once more.  NULL and empty texts have size 0 and give nothing; rows
    without a source form a source of their own.  Rows without an id are placed
    by their text.  Columns in ``keep`` are passed on and order rows of one id.
    """
    spark = docs.sparkSession
    out = run_dir(spark, "mix")
    place = F.when(F.col(id_col).isNull(), F.xxhash64(F.lit(mix.seed), F.col(text_col))).otherwise(F.xxhash64(F.lit(mix.seed), F.col(id_col)))
    sizes = write_table(docs.select(F.col(id_col), *keep, place.alias("place"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")), f"{out}/sizes")
    targets = write_table(source_targets(sizes, mix), f"{out}/targets")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    placed = sizes.join(targets, same(sizes, targets)).select(
        id_col, *keep, sizes["source"], "size", "source_size", "target", "source_blocks", "block_words", "shards",
        F.pmod("place", "shards").alias("shard"), "place")
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_blocks").alias("seats"))
    quotas = sainte_lague(shards, ["source"], "shard", "shard_size", "seats")
    in_shard = Window.partitionBy("source", "shard").orderBy("place", id_col, "size", *keep)
    before = F.sum("size").over(in_shard.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    laid = placed.withColumn("before", before).alias("d").join(
        quotas.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d.shard") == F.col("q.shard")))
    words = F.least(F.col("blocks") * F.col("block_words"), F.col("shard_size") * mix.max_repeats)
    taken = laid.select(F.col(f"d.{id_col}"), *keep, "size", "source_size", "target", "before", "shard_size", words.alias("words")).select(
        id_col, *keep, "size", "source_size", "target",
        F.expr("if(shard_size = 0, 0, words div shard_size)").cast("long").alias("copies"),
        F.expr("if(shard_size = 0, 0, least(size, greatest(0, words % shard_size - before)))").cast("long").alias("extra_words"))
    return taken.select(id_col, *keep, "size", "source_size", "target",
                        (F.col("copies") * F.col("size") + F.col("extra_words")).alias("taken"), "copies", "extra_words")


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Words wanted from each source, its blocks and the number of shards to select them in.

    A target stops at ``max_repeats`` times the source; the excess is shared
    among the others by weight.  Sorted by how soon they fill up, the sources
    that do are a prefix, so running sums give the final level in one pass over
    this one-row-per-source table.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    weights = F.array(*[F.lit(float(w)) for w in mix.weights])
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    below, above = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    filling = (per_source.withColumn("weight", F.get(weights, F.pmod(rank, F.lit(len(mix.weights))).cast("int")))
               .withColumn("cap", F.col("source_size").cast("double") * mix.max_repeats)
               .withColumn("wanted", F.sum("source_size").over(everything) * mix.epochs)
               .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("cap").over(below), F.lit(0.0))) / F.sum("weight").over(above))
               .withColumn("full", F.col("cap") <= F.col("level") * F.col("weight")))
    final = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", final * F.col("weight")))
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    table = (filling.withColumn("target", target).withColumn("all", F.lit(0))
             .withColumn("block_words", F.greatest(F.lit(1), F.least(F.lit(mix.block_words), F.floor(smallest / 16))).cast("long"))
             .withColumn("seats", F.round(F.sum("target").over(everything) / F.col("block_words")).cast("long")))
    blocks = sainte_lague(table, ["all"], "source", "target", "seats")
    return blocks.select("source", "source_size", "target", F.col("blocks").alias("source_blocks"), "block_words",
                         F.ceil(F.sqrt("n_docs")).cast("long").alias("shards"))


def sainte_lague(parties: DataFrame, group: list[str], party: str, weight: str, seats: str) -> DataFrame:
    """Add ``blocks``: the ``seats`` of each group, dealt to its parties by the highest quotients weight / (2k + 1).

    Rounding every party's exact share is the same method up to a few seats, at
    most half a seat per party in sum.  Only those are settled by ranking
    quotients, so the cost depends on the number of parties, not of seats.
    """
    whole = Window.partitionBy(*group)
    total = F.sum(weight).over(whole)
    share = F.when(total > 0, F.col(weight) / total).otherwise(F.lit(0.0))
    start = (parties.withColumn("_share", share).withColumn("_start", F.floor(F.col("_share") * F.col(seats) + 0.5))
             .withColumn("_parties", F.count("*").over(whole))
             .withColumn("_short", F.when(total > 0, F.col(seats)).otherwise(F.lit(0)) - F.sum("_start").over(whole)))
    reach = (F.floor(F.col("_share") * F.col("_parties") / 2) + 2).cast("long")
    more = F.sequence(F.col("_start"), F.col("_start") + reach - 1)
    less = F.when(F.col("_start") > 0, F.sequence(F.greatest(F.col("_start") - reach, F.lit(0)), F.col("_start") - 1))
    disputed = (start.where("_short != 0").select(*group, party, "_short", F.explode(
        F.when(F.col("_short") > 0, more).otherwise(less)).alias("_seat"), (F.col(weight).cast("double")).alias("_weight"))
        .where("_weight > 0").withColumn("_quotient", F.col("_weight") / (2 * F.col("_seat") + 1)))
    gain = F.col("_short") > 0
    first = Window.partitionBy(*group).orderBy(F.when(gain, -F.col("_quotient")).otherwise(F.col("_quotient")), party, "_seat")
    settled = (disputed.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= F.abs("_short"))
               .groupBy(*group, party).agg(F.sum(F.signum("_short")).cast("long").alias("_change")))
    keys = [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*group, party]]
    return start.alias("p").join(settled.alias("s"), keys, "left").select(
        *[f"p.{c}" for c in parties.columns], (F.col("_start") + F.coalesce("_change", F.lit(0))).alias("blocks"))


def mixed_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The documents that the mix takes words from, with all their columns and how they are taken.

    Where a document has a column of the same name already, the mix's starts with ``mix_``.
    """
    rows = with_row_key(docs)
    takes = mix_sources(rows, mix, keep=(ROW_KEY,)).where("taken > 0").drop("doc_id")
    added = [F.col(c).alias(f"mix_{c}" if c in docs.columns else c) for c in takes.columns if c != ROW_KEY]
    return whole_rows(rows, docs.columns).join(takes, ROW_KEY).select(*[F.col("row")[c].alias(c) for c in docs.columns], *added)

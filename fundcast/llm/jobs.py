"""The corpus operators applied to the tables of a data folder: ``documents``, ``pages``, ``benchmark``, ``conversations``, ``embeddings``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.llm import (alignment, decontamination, dialogue, licenses, mixing, packing, passages, privacy, quality, simhash, urls,
                          vector_codes, warc)
from fundcast.runtime import run_dir, write_table

#: URL rules as (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and rule failures of every document, with the verdict of the prose policy."""
    ledger = quality.quality_ledger(_table(spark, data_dir, "documents"))
    failures = F.col("failures")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality.rejected_by(failures, ("base", 1)).alias("base_failed"),
                         (~quality.rejected_by(failures, ("prose", 2))).alias("kept"), "failures")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near duplicates."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record reads back from the web archives it was written to."""
    return warc.archive_pages(spark, _table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that stand in an earlier document, or earlier in the same one."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers of every document by kind, and all spans to mask, those of disclosing words included."""
    found = privacy.personal_spans(_table(spark, data_dir, "documents"))
    names = [k.name for k in privacy.KINDS]
    written = {n: F.transform(n, _span_text(n)) for n in [*names, "term"]}
    base = F.concat(*[written[n] for n in names])
    return found.select("doc_id", *[F.size(n).cast("long").alias(f"n_{n}") for n in names],
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, written["term"]), ",").alias("spans"))


def _span_text(kind: str):
    return lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, data_dir, "pages"), rules)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that a document's whole text is, and the licences that its lines state."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"), licenses.known_digests(spark))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.find_test_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hits = decontamination.hit_words(F.col("starts"), F.col("ends"))
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered from the perspective of each speaker in it."""
    return dialogue.rotate_perspectives(_table(spark, data_dir, "conversations"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding in 16 codebooks trained on all of them, and its squared error, also summed by label."""
    usable = vector_codes.usable_vectors(_table(spark, data_dir, "embeddings"), parts=16)
    books = vector_codes.train_codebooks(usable, parts=16, entries=64, rounds=2)
    codes = write_table(vector_codes.encode_vectors(usable, books, ["vec_id", "label"]), run_dir(spark, "vector-codes"))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["of"])).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of a document's tokens lies in training sequences of 2048 tokens."""
    packed = packing.pack_texts(_table(spark, data_dir, "documents"), capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers group over each document, and how usual their links are in the corpus."""
    aligned = alignment.align_tokens(_table(spark, data_dir, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    weighed = alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

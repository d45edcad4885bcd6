"""Licence scans: look up the digest of a text's canonical form among those of known licence texts."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The usual one-line notices by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]


def whole_texts(folder: Path = Path(__file__).with_name("license_texts")) -> list[tuple[str, str]]:
    """The licences of ``folder``, one text file each, named by SPDX identifier; also without what follows their terms."""
    texts = [(path.name.removesuffix(".txt"), path.read_text()) for path in sorted(folder.glob("*.txt"))]
    end = "END OF TERMS AND CONDITIONS"
    return texts + [(name, text.partition(end)[0] + end) for name, text in texts if end in text]


#: Known texts by SPDX identifier.
LICENSES = [*NOTICES, *whole_texts()]

#: Spellings that licence texts treat as one: British and other variants, and the one that stands for them.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "authorisation": "authorization",
    "favour": "favor",
    "merchantibility": "merchantability",
    "https": "http",
}

#: A line that is a copyright notice: a year, a (c) or a capitalised holder follows the word.  "COPYRIGHT HOLDERS BE LIABLE" is none.
COPYRIGHT = (r"(?m)^[^\p{L}\p{N}\n]*(?:(?i:copyright)[^\p{L}\p{N}\n]*(?:(?i:\(c\))|©|[0-9]{4}|(?i:yyyy|year)\b)"
             r"|Copyright (?:by )?(?:the )?(?!(?:Holder|Owner|Notice|Licen[cs]e|Law|Act|Treaty|Disclaimer)s?\b)\p{Lu}"
             r"|(?i:\(c\)) *[0-9]{4}|©|(?i:all rights reserved)[^\p{L}\p{N}\n]*$)[^\n]*$")
#: A line, in canonical form, that only names a short licence.
TITLE = r"^(?:the )?(?:(?:mit|isc|expat|(?:new |modified |simplified )?bsd)(?: [23] clause)?|[23] clause bsd) license(?: (?:mit|isc|expat))?$"
#: Where BSD licences name the holder or number their conditions, and what stands for it.
BSD_VARIANTS = {
    r"\b[1-3] (?=redistributions (?:of|in) |neither the name)": "",
    r"(?<=neither the name )of .{1,200}? nor the names of (?:its |any )?contributors": "of holder nor contributors",
    r"(?<=software is provided by ).{1,200}?(?= as is )": "holder",
    r"(?<=in no event shall ).{1,200}?(?= be liable )": "holder",
}


def canonical_lines(text: Column) -> Column:
    """The lines of ``text`` in canonical form: lower case, words and digits only, one spelling, no copyright notices or titles."""
    plain = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT, ""))
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    varied = plain.rlike(r"\b(?:" + "|".join(SPELLINGS) + r")\b")
    respelled = plain
    for variant, standard in SPELLINGS.items():
        respelled = F.regexp_replace(respelled, rf"\b{variant}\b", standard)
    return F.filter(F.transform(F.split(F.when(varied, respelled).otherwise(plain), "\n"), lambda x: F.trim(x)),
                    lambda x: (x != "") & ~x.rlike(TITLE))


def canonical_text(lines: Column) -> Column:
    """The text of canonical ``lines``, however it was wrapped; BSD licences without their holder."""
    text = F.array_join(lines, " ")
    general = text
    for variant, standard in BSD_VARIANTS.items():
        general = F.regexp_replace(general, variant, standard)
    return F.when(text.startswith("redistribution and use in source and binary forms"), general).otherwise(text)


def known_digests(spark: SparkSession, licenses: list[tuple[str, str]] = LICENSES) -> DataFrame:
    """``digest`` and ``license`` of the known texts."""
    texts = spark.createDataFrame(licenses, "license string, text string")
    return texts.select(F.sha1(canonical_text(canonical_lines(F.col("text")))).alias("digest"), "license").distinct()


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the licence that its whole text is, and those that one of its lines states.

    ``text_license`` is NULL unless the text is a known one; ``notices`` is
    sorted and empty without any.  NULL and empty texts have neither.  Rows are
    looked at one by one, so ids may be missing or repeated.
    """
    lines = docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"), canonical_lines(F.col(text_col)).alias("lines"))
    texts = lines.select("key", "id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), canonical_text(F.col("lines")).alias("text"))),
        F.transform(F.array_distinct("lines"), lambda x: F.struct(F.lit(False).alias("whole"), x.alias("text"))))).alias("t"))
    looked_up = texts.select("key", "id", "t.whole", F.sha1("t.text").alias("digest")).join(F.broadcast(known), "digest", "left")
    # Every document has one whole text, so none is lost here.
    return looked_up.where("whole OR license IS NOT NULL").groupBy("key", "id").agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("text_license"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices")).select(
        F.col("id").alias(id_col), "text_license", "notices")

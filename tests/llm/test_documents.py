"""Corpus operators on documents, against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from fundcast.llm import decontamination, jobs, licenses, mixing, passages, privacy, quality, simhash
from fundcast.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, words long, n_words string"


def documents(spark, texts):
    """Rows with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, None if i % 5 == 4 else f"s{i % 3}", 7, "kept") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = ["the", "of", "and", "Éa", "x😀", "#tag", "long" * 9, "B", "a", "is", "on", "it"]
    made = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 200))) for _ in range(60)]
    return [*made, made[3], made[5] + " more", None, "", " \t\n", "one", "two words", "a b a b a b", "l\nl\n\nl\n \n", "w " * 30000]


def test_quality_measurements(spark, texts):
    rows = {r.doc_id: r for r in quality.quality_ledger(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        seen, covered = Counter(zip(words, words[1:], words[2:])), set()
        for k in range(len(words) - 2):
            if seen[tuple(words[k:k + 3])] > 1:
                covered |= {k, k + 1, k + 2}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
                    len(lines) - len(set(lines)), len(covered))
        assert tuple(rows[i][c] for c in quality.MEASUREMENTS) == expected, i


def test_policy_and_ablation(spark, texts):
    ledger = quality.quality_ledger(documents(spark, texts))
    rows = [r.failures for r in ledger.collect()]
    mask = quality.policy_mask(("base", 1))
    kept = quality.drop_rejected(documents(spark, texts), ("base", 1))
    assert kept.columns == documents(spark, texts).columns
    assert kept.count() == sum(not f & mask for f in rows)
    for r in quality.policy_ablation(ledger, ("prose", 1)).collect():
        bit = next(1 << x.bit for x in quality.RULES if x.name == r.rule)
        assert (r.rejected, r.rejected_alone) == (sum(bool(f & bit) for f in rows), sum(f == bit for f in rows))


def test_prose_may_be_of_any_length(spark, tmp_path):
    text = "\n".join(f"word{i} stands here" for i in range(340000))
    documents(spark, [text, "too short"]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.document_quality(spark, str(tmp_path)).collect()}
    assert rows[0].n_words > 1000000 and rows[0].failures == 4 and rows[0].kept and not rows[1].kept


def test_apportionment_by_highest_quotients(spark):
    rng = random.Random(1)
    rows = [(g, p, rng.choice([0, 1, rng.randint(1, 99), rng.randint(1, 10**6)]), 17 * g) for g in range(12) for p in range(g * 2 + 1)]
    got = mixing.sainte_lague(spark.createDataFrame(rows, "g int, p int, w long, n long"), ["g"], "p", "w", "n")
    blocks = {(r.g, r.p): r.blocks for r in got.collect()}
    for g in range(12):
        weights = {p: w for h, p, w, _ in rows if h == g and w}
        dealt = Counter()
        for _ in range(17 * g if weights else 0):
            dealt[max(weights, key=lambda p: (weights[p] / (2 * dealt[p] + 1), -p))] += 1
        assert all(blocks[h, p] == dealt[p] for h, p, _, _ in rows if h == g)


def test_mix_reaches_its_targets(spark, texts):
    docs = documents(spark, [t for t in texts for _ in range(3)])
    taken = mixing.mix_sources(docs)
    rows = taken.join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target + 64
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert sorted(taken.collect()) == sorted(mixing.mix_sources(docs).collect())
    assert mixing.mixed_documents(docs).where("taken = 0").count() == 0


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints):
    """Smallest reachable position of every fingerprint, by trying all pairs."""
    root = list(range(len(prints)))
    for _ in prints:
        low = [min(root[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= 2) for x in prints]
        if low == root:
            break
        root = low
    return root


def test_near_duplicates(spark, texts):
    prints = [fingerprint(t) for t in texts]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [int(rows[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == classes(prints)
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes(prints)))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (5, "quite another text"), (1, "quite another text"), (None, "a b c d"), (None, "no id here"),
            (None, "no id here")]
    docs = spark.createDataFrame([(i, t, "s", 7, "kept") for i, t in rows], SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [
        ("1", "quite another text"), ("5", "a b c d"), ("None", "no id here")]


@pytest.mark.parametrize("tree_size", [1000, 4])
def test_dense_fingerprints_lose_no_link(spark, tree_size):
    rng = random.Random(3)
    prints = set()
    for _ in range(8):
        base = rng.getrandbits(64)
        for _ in range(40):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    prints = sorted(prints)
    nodes = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "node long, fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.similar_fingerprints(nodes, tree_size)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == classes(prints)


def test_benchmark_windows(spark, texts):
    texts = [*texts, "Intro. " + " ".join(f"w{i}" for i in range(8, 30)) + " end", "short ITEM here", "w1 w2 w3"]
    items = [(1, " ".join(f"w{i}" for i in range(20))), (2, "short item"), (None, " ".join(f"W{i}" for i in range(15, 40))),
             (3, None), (4, "!?"), (1, "short item")]
    table = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1) if size else []:
            windows.setdefault(tuple(words[k:k + size]), set()).add(item)
    for size in (1 << 20, 40):
        found = decontamination.find_test_items(documents(spark, texts), table, automaton_bytes=size).collect()
        assert len(found) == len(texts)
        for r in found:
            words, hit, held = split(texts[r.doc_id]), set(), set()
            for window, own in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        held |= own
            spans = {i for a, b in zip(r.starts, r.ends) for i in range(a, b)}
            assert (r.n_words, spans, set(r["items"])) == (len(words), hit, {str(i) for i in held if i is not None})
    clean = decontamination.remove_test_items(documents(spark, texts), table, max_coverage=1.0)
    assert clean.count() == len(texts) and clean.columns == documents(spark, texts).columns
    after = {r.doc_id: r.text for r in clean.collect()}
    assert after[len(texts) - 2] == " here" and after[0] == texts[0]


def test_repeated_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n))
    shared = [prose(60) for _ in range(40)]
    texts = [f"{prose(rng.randint(5, 90))} {s} {prose(50)}" for s in shared for _ in range(3)] + [prose(300) for _ in range(40)]
    docs = documents(spark, [*texts, None, "", "same " * 500])
    found = passages.repeated_passages(docs).collect()
    again = {i for i in range(120) if i % 3}
    hits = {r.doc_id for r in found} - {len(texts) + 2}
    assert hits <= again and len(hits) >= 0.95 * len(again)
    wrong = [r for r in found if r.doc_id in hits and r.kept_id != r.doc_id // 3 * 3]
    assert not wrong
    for r in found:
        if r.doc_id in hits:
            part = " ".join(docs_words(texts[r.doc_id])[r.first_word:r.end_word])
            assert part in texts[r.kept_id]
    assert passages.repeated_passages(passages.drop_repeated_passages(docs)).where(F.col("doc_id") < 120).count() == 0


def docs_words(text):
    return text.split(" ")


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and sum(
        int(c) if i % 2 == 0 else int(c) * 2 - 9 * (c > "4") for i, c in enumerate(reversed(d))) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
}


def test_identifiers(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab1 2.-+@%_()34567890é😀") for _ in range(300)) for _ in range(300)]
    texts += ["".join(rng.choice("12345 -+.") for _ in range(200)) for _ in range(300)]
    texts += ["1" * 50000, "a" * 50000, "+1" + " " * 50000, "1 " * 50000, "4111 1111-1111 1111", "é +1 (555) 010-9999.", None, ""]
    for r in privacy.find_identifiers(documents(spark, texts)).collect():
        for kind, (pattern, holds) in PATTERNS.items():
            expected = [m.span() for m in re.finditer(pattern, texts[r.doc_id] or "") if holds(m[0], re.sub("[^0-9]", "", m[0]))]
            assert [(s.start, s.end) for s in r[kind]] == expected, (r.doc_id, kind)


def test_words_that_disclose_an_identifier_are_masked(spark):
    filler = ["green", "water", "table", "stone", "cloud", "river"]
    told = [f"{filler[i]} contact Zebedee about this at zed@mail.example now {filler[-i]} please" for i in range(5)]
    other = [f"please contact {w} about this now" for w in filler * 8]
    docs = documents(spark, [*told, *other, None, "call +1 555 010 9999 or 555"])
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert len(clean) == docs.count() and clean[len(clean) - 2] is None and clean[7] == other[2]
    assert clean[len(clean) - 1] == "call [PHONE] or 555"
    for i in range(5):
        assert "Zebedee" not in clean[i] and "zed@" not in clean[i] and " contact " in clean[i] and "[EMAIL]" in clean[i]


def test_texts_with_thousands_of_identifiers(spark):
    # Made-up addresses; some are longer than the pieces in which texts are read, some touch each other.
    rng = random.Random(6)
    text = "".join(rng.choice(["é😀 ", "write to ", "\n", f"u{i}@mail.example ", f"{i}@a.b@c.d ", "10.0.0.7 "]) for i in range(9000))
    text += f"{'x' * 3000}@mail.example and {'y' * 1024}@mail.example"
    row = privacy.find_identifiers(documents(spark, [text])).first()
    for kind in ("email", "ip"):
        pattern, holds = PATTERNS[kind]
        expected = [m.span() for m in re.finditer(pattern, text) if holds(m[0], re.sub("[^0-9]", "", m[0]))]
        assert len(expected) > 1000 and [(s.start, s.end) for s in row[kind]] == expected
    masked = re.sub(PATTERNS["ip"][0], "[IP]", re.sub(PATTERNS["email"][0], "[EMAIL]", text))
    assert privacy.sanitise(documents(spark, [text])).first().text == masked


def test_disclosing_words_are_masked_however_far_from_the_identifier(spark):
    # Made-up people and addresses.
    gap = "green water table " * 20
    told = [f"Zebedee wrote {gap}{i} to zed@mail.example {gap} Ng {gap} zed@mail.example Zebedee" for i in range(4)]
    clean = [r.text for r in privacy.sanitise(documents(spark, [*told, *[f"to {gap} wrote {i}" for i in range(60)]])).collect()]
    assert len(clean) == 64 and not [t for t in clean if re.search("Zebedee|Ng|zed@", t)]
    assert sum(t.count("[EMAIL]") for t in clean) == 8 and all(gap.strip() in t and "wrote" in t for t in clean)
    once = privacy.sanitise(documents(spark, [told[0], told[0], *[f"to {gap} wrote {i}" for i in range(60)]]))
    assert once.where("text like '%Ng%'").count() == 2


def test_license_scan(spark):
    mit = next(text for name, text in licenses.LICENSES if name == "MIT" and len(text) > 500)
    texts = ["Copyright (c) 2020 A. Person\n\n" + mit.upper().replace("\n", " \n "), "Prose.\nlicensed under the Apache Licence version 2.0",
             "Licensed under CC BY-NC 4.0.\nReleased under the MIT license", "Not Licensed under CC BY-NC 4.0. at all", None, "",
             "Released under the MIT License."]
    rows = {r.doc_id: (r.text_license, r.notices) for r in licenses.scan_licenses(
        documents(spark, texts), licenses.known_digests(spark)).collect()}
    assert rows == {0: ("MIT", []), 1: (None, ["Apache-2.0"]), 2: (None, ["CC-BY-NC-4.0", "MIT"]), 3: (None, []), 4: (None, []),
                    5: (None, []), 6: ("MIT", ["MIT"])}


USUAL_MIT = """MIT License

Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""


def test_whole_licenses_in_any_wrapping(spark):
    stored = dict(reversed(licenses.whole_texts()))
    wrapped = lambda text, width: "\n\n".join(textwrap.fill(p, width) for p in text.split("\n\n"))
    bsd = stored["BSD-3-Clause"].replace("The Regents of the University of California", "2020, A. Person").replace(
        "the University", "the copyright holder").replace("REGENTS", "COPYRIGHT HOLDERS").replace("1. ", "* ").replace("2. ", "* ")
    cases = [(USUAL_MIT, "MIT"), ("ISC License\n\nCopyright A. Person\n\n" + wrapped(stored["ISC"], 60), "ISC"),
             ("BSD 3-Clause License\n\n" + bsd, "BSD-3-Clause"), (stored["BSD-2-Clause"], "BSD-2-Clause"),
             (stored["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 A. Person"), "Apache-2.0"),
             (stored["Apache-2.0"].partition("   APPENDIX")[0], "Apache-2.0"), (stored["GPL-3.0-only"], "GPL-3.0-only"),
             (stored["CC0-1.0"], "CC0-1.0"), (USUAL_MIT.replace("free of charge", "for a fee"), None)]
    rows = licenses.scan_licenses(documents(spark, [t for t, _ in cases]), licenses.known_digests(spark)).collect()
    assert {r.doc_id: r.text_license for r in rows} == {i: name for i, (_, name) in enumerate(cases)}


def test_rows_without_an_id_or_with_a_repeated_one_are_handled_like_others(spark):
    # Made-up address and benchmark item.
    text = "reach me at zed@mail.example today " + " ".join(f"w{i}" for i in range(12)) + " and " + "more " * 40
    docs = spark.createDataFrame([(i, text, "s", 7, "kept") for i in (None, None, 1, 1)], SCHEMA)
    items = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(12)))], "item_id long, text string")
    clean = privacy.sanitise(decontamination.remove_test_items(docs, items))
    assert clean.columns == docs.columns
    assert [("[EMAIL]" in r.text, "w5" in r.text) for r in clean.collect()] == [(True, False)] * 4
    mixed = mixing.mixed_documents(docs, mixing.Mix(epochs=2)).collect()
    assert sorted(str(r.doc_id) for r in mixed) == ["1", "1", "None", "None"]
    assert len(decontamination.find_test_items(docs, items.union(items), automaton_bytes=40).collect()) == 4


def test_passages_of_rows_without_an_id_or_stored_twice(spark):
    rng = random.Random(12)
    shared, other = (" ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 999)}" for _ in range(150)) for _ in range(2))
    rows = [(7, shared), (7, shared), (None, shared), (None, shared), (9, other), (9, shared), (3, "short text")]
    docs = spark.createDataFrame([(i, t, "s", 7, "kept") for i, t in rows], SCHEMA).repartition(3)
    found = passages.repeated_passages(docs).collect()
    assert sorted(str(r.doc_id) for r in found) == ["7", "9", "None", "None"]
    assert all(r.kept_id == 7 and r.first_word == 0 and r.end_word == 150 for r in found)
    left = passages.drop_repeated_passages(docs)
    assert left.columns == docs.columns and sorted(r.text for r in left.collect()) == sorted(["", "", "", "", shared, other, "short text"])


def test_licenses_of_rows_without_an_id_or_with_a_repeated_one(spark):
    notice = "Released under the MIT License."
    docs = spark.createDataFrame([(i, t, "s", 7, "kept") for i, t in [(None, notice), (None, "prose"), (1, notice), (1, "prose"), (1, None)]], SCHEMA)
    rows = [(r.doc_id, r.text_license, r.notices) for r in licenses.scan_licenses(docs, licenses.known_digests(spark)).collect()]
    assert sorted(rows, key=str) == sorted([(None, "MIT", ["MIT"]), (None, None, []), (1, "MIT", ["MIT"]), (1, None, []), (1, None, [])], key=str)


def test_small_sources_get_their_share(spark):
    docs = spark.createDataFrame([(1, "a b c d", "s", 7, "kept"), (2, "one two " * 50, "t", 7, "kept"), (3, None, "u", 7, "kept")], SCHEMA)
    for table in (docs, docs.where("doc_id = 1")):
        sources = {r.doc_id: (r.taken, r.target) for r in mixing.mix_sources(table).collect()}
        assert all(abs(taken - target) <= 1 for taken, target in sources.values()) and sources[1][0] > 0


def test_empty_table(spark):
    empty = documents(spark, ["x"]).where("doc_id < 0")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    results = [quality.quality_ledger(empty), mixing.mix_sources(empty), simhash.near_duplicates(empty), passages.repeated_passages(empty),
               privacy.personal_spans(empty), licenses.scan_licenses(empty, licenses.known_digests(spark)),
               decontamination.find_test_items(empty, items), privacy.sanitise(empty)]
    assert [r.count() for r in results] == [0] * len(results)

"""Packing, token alignment and vector codes against plain Python versions. All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fundcast.llm import alignment, jobs, packing, vector_codes

SCHEMA = "doc_id long, text string, length string, links int, _row_key string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    vocabulary = ["the", "of", "Éa", "x😀", "#tag", "long" * 9, "naïve", "don't", "2024", "  ", "\n", "<|endoftext|>", "<s>", "日本語", "\t"]
    made = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 120))) for _ in range(50)]
    return [*made, made[3], None, "", " ", "a", "a▁b", "\x00", "word " * 5000, "a" * 9000, " " * 120000 + "x"]


@pytest.fixture(scope="module")
def documents(spark, texts, tmp_path_factory):
    folder = tmp_path_factory.mktemp("texts")
    rows = [(None if i == 4 else min(i, 52), t, "kept", 7, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_packed_sequences_hold_every_token_once(spark, texts, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = jobs.packed_sequences(spark, documents).collect()
    expected = Counter()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048), len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[None if i == 4 else min(i, 52), piece, a, b - a, zlib.crc32(array("I", ids[a:b]).tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    assert_gapless(rows, 2048)
    assert len({r.sequence_id for r in rows}) <= math.ceil(sum(r.length for r in rows) / 2048) + 1


def assert_gapless(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, [*places[1:], (sum(n for _, n in places), 0)]))
        assert places[0][0] == 0 and sum(n for _, n in places) <= capacity


def test_sequences_merge_up_the_tree(spark, monkeypatch):
    monkeypatch.setattr(packing, "FAN_IN", 2)
    monkeypatch.setattr(packing, "PACKED_AT_ONCE", 150)
    rng = random.Random(2)
    docs = [(i, "a " * rng.choice([3, 5, 9, 14, 25, 28])) for i in range(600)]
    rows = packing.pack_texts(spark.createDataFrame(docs, "doc_id long, text string").repartition(9), capacity=32).collect()
    assert len(rows) == 600
    assert_gapless(rows, 32)
    placed, n = packing.best_fit(np.array([r.length for r in rows]), 32), len({r.sequence_id for r in rows})
    assert n <= 1.05 * len(placed[2])


def test_best_fit_takes_the_tightest_bin():
    bins, offsets, packed = packing.best_fit(np.array([5, 7, 2, 3, 3]), 10)
    assert bins.tolist() == [1, 0, 1, 0, 1] and offsets.tolist() == [0, 0, 8, 7, 5] and packed.tolist() == [10, 10]


def aligned_plainly(text, a_bytes, b_bytes, a_ids, b_ids):
    """Groups as text, and links as a list of pairs; nothing where the tokens do not spell the text."""
    if not text or any(b"".join(x) != b" " + text.encode() for x in (a_bytes, b_bytes)):
        return "", []
    ends = [np.cumsum([len(t) for t in x]).tolist() for x in (a_bytes, b_bytes)]
    common, groups = sorted(set(ends[0]) & set(ends[1])), []
    for low, high in zip([0, *common], common):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, at) if low < e <= high) for ids, at in zip((a_ids, b_ids), ends)))
    links = [(x, y) for x, e, s in zip(a_ids, ends[0], a_bytes) for y, f, t in zip(b_ids, ends[1], b_bytes)
             if e - len(s) < f and f - len(t) < e]
    return ";".join(groups), links


def test_aligned_tokens(spark, texts, tmp_path):
    texts = [t if t is None else t[:2000] for t in texts]
    spark.createDataFrame([(i, t, "kept", 7, "clash") for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = {c: bytes([b]) for b, c in bytes_to_characters().items()}
    expected = []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        a_bytes = [b"".join(byte[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        groups, links = aligned_plainly(text, a_bytes, b_bytes, a, b)
        expected.append((len(a), len(b), groups, links) if groups else (0, 0, "", []))
    support = Counter(pair for *_, links in expected for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in support.items():
        highest[a] = max(highest[a], n)
    rows = {r.doc_id: r for r in jobs.aligned_tokens(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts) and sum(bool(e[0]) for e in expected) > 40
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        assert rows[i][1:] == (n_a, n_b, len(groups.split(";")) if groups else 0, len(links), sum(support[p] == highest[p[0]] for p in links),
                               sum(support[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else ""), i


def bytes_to_characters():
    """The usual table of byte-level vocabularies: printable characters stand for themselves, the others for those from 256 on."""
    table, more = {}, 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            table[b] = chr(b)
        else:
            table[b], more = chr(more), more + 1
    return table


def test_pointers_reach_the_end_of_long_groups():
    ends_a, ends_b = np.arange(2, 100003, 2), np.concatenate((np.arange(1, 100000, 2), [100002]))
    a, b = alignment.group_labels(ends_a, ends_b)
    assert not a.any() and not b.any()


def vectors(rng, n):
    centres = rng.normal(size=(9, 32))
    rows = centres[rng.integers(0, 9, n)] + rng.normal(scale=0.2, size=(n, 32))
    rows[rng.random(n) < 0.3] = rows[0]
    return rows.astype(np.float32).tolist()


def test_vector_codes(spark, tmp_path):
    rng = np.random.default_rng(3)
    good = vectors(rng, 700)
    rows = [(i * 3 % 701, v, None if i % 5 == 0 else i % 3, "kept") for i, v in enumerate(good)]
    odd = [None, [], [1.0] * 16, [math.nan] + [0.0] * 31, [math.inf] + [0.0] * 31, [None] + [0.0] * 31]
    spark.createDataFrame([*rows, *[(-i, v, 1, "odd") for i, v in enumerate(odd, 1)]],
                          "vec_id long, embedding array<float>, label int, code string").repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet")
    rows.sort()
    x = np.floor(np.array([r[1] for r in rows]) * 256).astype(int).reshape(-1, 16, 2)
    books = x[:64].transpose(1, 0, 2).copy()

    def assign():
        distance = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        return distance.argmin(axis=2), distance.min(axis=2).sum(axis=1)

    for _ in range(2):
        codes, _ = assign()
        for p in range(16):
            for e in set(codes[:, p].tolist()):
                books[p, e] = x[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    codes, errors = assign()
    by_label = Counter()
    for r, e in zip(rows, errors.tolist()):
        by_label[r[2]] += e
    digest = hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    expected = [(r[0], "".join(f"{c:02x}" for c in code), e, by_label[r[2]], digest) for r, code, e in zip(rows, codes, errors.tolist())]
    assert sorted(tuple(r) for r in jobs.compressed_vectors(spark, str(tmp_path)).collect()) == expected


@pytest.mark.parametrize("salted", [1, 1 << 16])
def test_codebooks_do_not_depend_on_salts_or_partitions(spark, monkeypatch, salted):
    monkeypatch.setattr(vector_codes, "MEMBERS", salted * 10)
    rows = [(i, v) for i, v in enumerate(vectors(np.random.default_rng(5), 300))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(1 + 4 * (salted == 1))
    books = vector_codes.train_codebooks(table, parts=4, entries=8, rounds=4)
    x = np.floor(np.array([v for _, v in rows], np.float32) * 256).astype(int).reshape(-1, 4, 8)
    plain = x[:8].transpose(1, 0, 2).copy()
    for _ in range(4):
        codes = ((x[:, :, None] - plain[None]) ** 2).sum(axis=3).argmin(axis=2)
        for p in range(4):
            for e in set(codes[:, p].tolist()):
                plain[p, e] = x[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    assert (books == plain).all()


@pytest.mark.parametrize("job, table, schema", [
    (jobs.compressed_vectors, "embeddings", "vec_id long, embedding array<float>, label int"),
    (jobs.packed_sequences, "documents", "doc_id long, text string"), (jobs.aligned_tokens, "documents", "doc_id long, text string")])
def test_empty_tables_give_no_rows(spark, tmp_path, job, table, schema):
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert job(spark, str(tmp_path)).collect() == []

"""The whole corpus pipeline on a table with odd columns and rows. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_documents_keep_their_columns_through_all_stages(spark, tmp_path):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ba", "ce", "di", "fo", "gu", "ha", "ki", "lo") for b in ("ren", "sta", "mil", "tor", "ves", "nap", "rud", "gel")]
    prose = lambda n: ". ".join(" ".join(rng.choice(words) for _ in range(9)).capitalize() for _ in range(n)) + "."
    texts = [prose(12) for _ in range(40)]
    item = " ".join(rng.choice(words) for _ in range(15))
    texts[1] = texts[0]
    texts[2] += f" {item} and more."
    texts[3] += " Write to zed@mail.example today."
    rows = [(None if i == 5 else i, t, f"s{i % 2}", i * 10, f"mask {i}", -i, "x") for i, t in enumerate([*texts, "too short", None, ""])]
    schema = "doc_id long, text string, source string, _id long, _mask string, size long, starts string"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns[:7] == ["doc_id", "text", "source", "_id", "_mask", "size", "starts"] and "mix_size" in result.columns
    kept = {r["_id"] // 10: r for r in result.collect()}
    assert all((r["doc_id"], r["_mask"], r["size"], r["starts"]) == (None if i == 5 else i, f"mask {i}", -i, "x") for i, r in kept.items())
    assert 0 in kept and 1 not in kept and not {40, 41, 42} & set(kept) and len(kept) > 30
    assert all(r["text"] == texts[i] for i, r in kept.items() if i not in (2, 3))
    assert item not in kept[2]["text"] if 2 in kept else True
    assert "zed@" not in kept[3]["text"] if 3 in kept else True

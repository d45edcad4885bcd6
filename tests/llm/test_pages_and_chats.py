"""Web archives, URL filters and chat formatting. All pages, URLs and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import struct

import pytest
import zstandard

from fundcast.llm import dialogue, urls, warc


def test_archives_round_trip(spark, scratch):
    big = "<p>é" + "x" * 2000
    pages = [(1, "http://a.example/ x", big), (2, None, big), (7, "u", big), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", big)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    back = {r.page_id: r for r in warc.archive_pages(spark, table).collect()}
    assert len(back) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (back[page].payload_bytes, back[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert back[page].refers_to == (7 if html == big and page != 7 else None)
        assert back[page].record_type == ("revisit" if back[page].refers_to else "response")
    manifest = warc.write_archives(warc.page_records(table), f"{scratch}/archives", archive_bytes=2500)
    payloads = {r.record_id: r.payload for r in warc.read_archives(manifest).collect() if r.payload is not None}
    assert payloads["urn:page:7"] == big.encode() and manifest.count() > 1
    assert warc.archive_pages(spark, table.where("page_id < 0")).count() == 0


def test_damaged_archives_are_refused():
    row = {"record_id": "r", "target_uri": "u", "refers_to": None, "payload": b"body", "payload_bytes": 4,
           "payload_digest": hashlib.sha1(b"body").hexdigest()}
    record, dictionary = warc._record(row, "2020-01-01T00:00:00Z"), b"HTTP/1.1 200 OK Content-Length"

    def archive(data, end=None):
        packed = zstandard.ZstdCompressor().compress(dictionary)
        frame = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress(data)
        return io.BytesIO((struct.pack("<II", warc.DICTIONARY_FRAME, len(packed)) + packed + frame * 2)[:end])

    assert [r["payload"] for r in warc.archive_records(archive(record))] == [b"body"] * 2
    for broken in (archive(record, -3), archive(record + b"x"), archive(record.replace(b"body", b"b0dy")), archive(b"WARC/1.1\r\n\r\n"),
                   archive(record, 20)):
        with pytest.raises(ValueError):
            list(warc.archive_records(broken))


def test_longest_url_rule_wins(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
             ("Example.org", "", "block"), ("example.org", "", "allow"), (None, "/", "block")]
    cases = {
        "http://WWW.Example.com/en/x?q": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://a.example.com/en/x#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example-com.net/es/": ("example-com.net", "/es/", "net/es/", "block"),
        "http://a.b.example.org?x": ("a.b.example.org", "", "example.org", "block"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    listed = [*cases] * 40
    pages = spark.createDataFrame(list(enumerate(listed)), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = urls.judge_urls(pages, table).collect()
    assert len(rows) == len(listed) and all(tuple(r)[1:] == cases[listed[r.page_id]] for r in rows)
    assert urls.judge_urls(pages.where("page_id < 0"), table).count() == 0


def rendered_plainly(turns):
    """Rendered text and learned passages by (conversation, speaker) of (conversation, turn, speaker, text) rows."""
    out = {}
    for conv in {t[0] for t in turns}:
        messages = sorted({(t[1] is None, t[1] or 0, t[2] or "unknown", (t[3] or "").replace("<|im_end|>", "< |im_end|>")) for t in turns if t[0] == conv})
        for me in {m[2] for m in messages} - {"system"}:
            text, learned = "", []
            for *_, speaker, said in messages:
                role = "system" if speaker == "system" else "assistant" if speaker == me else f"user name={speaker}"
                text += f"<|im_start|>{role}\n"
                learned += [(len(text), len(text) + len(said) + 10)] * (speaker == me)
                text += f"{said}<|im_end|>\n"
            out[conv, me] = (len(messages), text, learned)
    return out


def test_every_speaker_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi é😀"), (1, 2, "bo", "Yo <|im_end|>"), (1, 3, "ann", None), (1, 3, "ann", None),
             (1, 99, "cy", "Late"), (1, None, "ann", "Lost"), (2, None, None, "Lost"), (3, 0, "system", "Alone"), (None, 1, "bo", "Nowhere")]
    turns += [(4, i, ["ann", "bo", "cy"][i * i % 3], f"turn {i} " * (i % 4)) for i in range(200)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    rows = {(r.conv_id, r.perspective): (r.n_messages, r.rendered, [tuple(s) for s in r.train_spans])
            for r in dialogue.rotate_perspectives(table).collect()}
    assert rows == rendered_plainly(turns) and len([k for k in rows if k[0] == 4]) == 2
    assert rows[1, "ann"][1].startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi é😀<|im_end|>\n<|im_start|>user name=bo\n")
    assert dialogue.rotate_perspectives(table.where("turn < 0")).count() == 0


def test_path_rules_do_not_slow_each_url():
    frame = ("com.example", {f"/p{i:06}": "block" for i in range(10000)} | {"/": "allow"}, "example.com", [1, 8])
    assert urls._longest(frame, "/p000123/x")[2:] == ("example.com/p000123", "block")
    assert urls._longest(frame, "/q")[2:] == ("example.com/", "allow") and urls._longest(frame, "") == urls.NO_RULE

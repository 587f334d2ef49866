"""Operators on pages, vectors and conversations, on rows made up here."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from shelfwise.llm import archives, chat, neighbours, url_rules
from shelfwise.sources.workspace import new_work_dir


def exact_top(rows, asked, k):
    out = []
    for q, v in asked.items():
        best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("scale", [50, 10**8])
def test_top_k_matches_brute_force(spark, scale):
    rng = np.random.default_rng(scale)
    centres = rng.integers(-scale, scale, (6, 5))
    vectors = (centres[rng.integers(0, 6, 700)] + rng.integers(-5, 5, (700, 5))).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(i, vectors[0]) for i in range(700, 900)] + [(900, [0] * 5)]
    odd = [(None, vectors[0]), (901, None), (902, [7])]
    frame = spark.createDataFrame([(*r, 1) for r in rows + odd], "id long, vector array<long>, cell int")
    asked = {i: v for i, v in rows if i % 50 == 0}
    whole = [*rows, (902, [7, 0, 0, 0, 0])]
    queries = frame.where("id % 50 = 0")
    got = neighbours.top_k_by_product(frame, queries.union(queries), 5, slice_rows=100, query_rows=7)
    assert sorted(map(tuple, got.collect())) == exact_top(whole, asked, 5)


def test_top_k_with_few_rows(spark):
    frame = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "id long, vector array<long>")
    assert sorted(map(tuple, neighbours.top_k_by_product(frame, frame, 5).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert neighbours.top_k_by_product(frame.limit(0), frame, 5).count() == 0
    assert neighbours.top_k_by_product(frame, frame.limit(0), 5).count() == 0


def test_usable_vectors(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)]
    frame = spark.createDataFrame(rows, "v array<float>").where(neighbours.usable(neighbours.F.col("v")))
    assert [r[0] for r in frame.select(neighbours.to_fixed_point(neighbours.F.col("v"), 256)).collect()] == [[128, -1], []]


URLS = [
    "http://www.Example.org/es/1?x=/en/", "https://example.org/en/12", "https://example.org/en/2#a", "http://notexample.org/es/",
    "http://a.com/fr", "http://a.com/fr/", "ftp://com/de/x://org/", "no address", None, "", "http://", "http://org", "HTTP://X.ORG?/q", "http://ÄB.org/",
]


def test_url_rules(spark):
    rules = spark.createDataFrame(url_rules.SITE_RULES, "rule string, verdict string")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id int, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(URLS))] == [
        ("www.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("notexample.org", "/es/", "org/", "allow"), ("a.com", "/fr", None, "allow"),
        ("a.com", "/fr/", "com/fr/", "allow"), ("com", "/de/x://org/", "com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("org", "", None, "allow"), ("x.org", "", None, "allow"), ("Äb.org", "/", "org/", "allow"),
    ]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_url_rules_of_equal_length_and_long_addresses(spark):
    rules = spark.createDataFrame([("a.org/b", "allow"), ("org/b.x", "block"), ("a.org/b", "allow")], "rule string, verdict string")
    urls = ["http://a.org/b.x", "http://a.org/b.y", "http://a.org/b" + "/long" * 300_000, f"http://{'sub.' * 5000}a.org/b"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls * 2)], "page_id int, url string")
    got = sorted((r.page_id, r.rule, r.verdict, len(r.path)) for r in url_rules.judge_urls(pages, rules).collect())
    expected = [("org/b.x", "block", 4), ("a.org/b", "allow", 4), ("a.org/b", "allow", 1_500_002), ("a.org/b", "allow", 2)]
    assert got == [(i, *row) for i, row in enumerate(expected * 2)]


def test_cascade_is_exact(spark):
    """Enough keys that the first filter lets some unlisted ones through."""
    keys = spark.range(60_000).selectExpr("concat('host', id, '/') AS key", "id % 5 = 0 AS listed")
    levels = url_rules.build_cascade(keys)
    assert len(levels) > 1
    assert keys.where(url_rules.is_listed(keys["key"], levels) != keys["listed"]).count() == 0


def test_filters_do_not_grow_with_unlisted_keys(spark):
    keys = spark.range(400_000).selectExpr("concat('host', id, '/') AS key", "id % 40000 = 0 AS listed")
    levels = url_rules.build_cascade(keys)
    assert max(len(level.bits) for level in levels) < 200
    assert keys.where(url_rules.is_listed(keys["key"], levels) != keys["listed"]).count() == 0


def test_conversations_read_back(spark):
    """Texts made up to hold marks, backslashes and line ends."""
    rng = random.Random(2)
    parts = ["<|end|>", "<|", "<\\|", "<\\\\|turn|>", "|>", "<", "|", "\\", "\n", "hi $1", "", "<|text|>", "é"]
    said = lambda: "".join(rng.choices(parts, k=6))
    rows = [(c, t, ("user", "assistant")[t % 2], said()) for c in range(30) for t in range(4)]
    rows += [(50, 0, "user", None), (50, None, None, "x"), (51, 1, "<|end|>", "x"), (None, 0, "user", "hi"), (None, 1, "assistant", "ho")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, segments int")
    done = chat.format_conversations(frame)
    got = {r.conv_id: r for r in done.withColumn("read", chat.read_turns(done["formatted"])).collect()}
    for c in {r[0] for r in rows}:
        turns = sorted((-1 if t is None else t, role or "", text or "") for i, t, role, text in rows if i == c)
        assert [tuple(t) for t in got[c].read] == [t[1:] for t in turns]
        assert "".join(s.text for s in got[c].segments) == got[c].formatted
        assert [s.loss for s in got[c].segments] == [x for t in turns for x in (False, t[1] == "assistant", False)]
        assert got[c].in_order == (c not in (50, 51))
    digest = {r.conv_id: r for r in chat.conversation_digests(frame).collect()}
    learned = "".join(text for i, _, role, text in rows if i == 3 and role == "assistant")
    assert (digest[3].loss_chars, digest[3].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_conversations_with_repeated_and_long_turns(spark):
    long = "a <|end|> \\\n" * 100_000
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", long), (1, 1, "assistant", long), (1, 2, "user", "hi"), (1, 2, "user", "hi")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    done = chat.format_conversations(frame)
    assert [tuple(t) for t in done.select(chat.read_turns(done["formatted"])).first()[0]] == [r[2:] for r in rows]
    digest = chat.conversation_digests(frame).first()
    assert (digest.n_turns, digest.loss_chars) == (5, 2 * len(long))
    assert digest.loss_sha256 == hashlib.sha256((long * 2).encode()).hexdigest()


def page_rows() -> list[tuple]:
    rng = random.Random(1)
    bodies = ["".join(rng.choices("<p>abc é\r\n\r\n", k=rng.randint(100, 900))) for _ in range(60)]
    rows = [(i, f"http://x.org/{i}", b) for i, b in enumerate(bodies)] + [(100 + i, None, bodies[7]) for i in range(30)]
    return [*rows, (200, "http://x\r\ny/é", ""), (201, "u", None), (202, "u", "tiny"), (203, "u", "tiny"), (None, "u", bodies[7]), (5, "again", bodies[5])]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(*r, "x") for r in page_rows()], "page_id long, url string, html string, digest string").repartition(4)
    folder = new_work_dir(spark, "test-archives")
    archives.write_archives(pages, folder, file_bytes=5000)
    got = archives.read_archives(spark, f"{folder}/archives").collect()
    assert len(got) == len(page_rows()) and not any(r.problem for r in got)
    by_id = {r.record_id.removeprefix(archives.PAGE_URN): r for r in got}
    for page, _, html in page_rows():
        r, body = by_id["" if page is None else str(page)], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        if page is not None and page in range(100, 130):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"{archives.PAGE_URN}7", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, body)
    archives.write_archives(pages.limit(0), f"{folder}-none")
    assert archives.read_archives(spark, f"{folder}-none/archives").count() == 0


def test_archives_hold_very_long_pages(spark):
    bodies = ["<p>é long page</p>" * 400_000, "x" * 100]
    pages = spark.createDataFrame([(i, "http://x.org/", bodies[i % 2]) for i in range(4)], "page_id long, url string, html string")
    folder = new_work_dir(spark, "test-long-pages")
    archives.write_archives(pages, folder, file_bytes=1000)
    got = {r.record_id.removeprefix(archives.PAGE_URN): r for r in archives.read_archives(spark, f"{folder}/archives").collect()}
    assert [got[str(i)].record_type for i in range(4)] == ["response", "response", "revisit", "revisit"]
    assert bytes(got["0"].payload) == bodies[0].encode() and got["2"].payload_digest == got["0"].payload_digest


def test_damaged_records_are_reported():
    """Bytes damaged here on purpose."""
    good = archives.record(1, "http://x.org/", b"payload", None, "2020-01-01T00:00:00Z")
    assert archives.parse_record(good)["payload"] == b"payload"
    for bad in (good.replace(b"payload", b"PAYLOAD"), good[:-6], good.replace(b"WARC/1.1", b"HTTP/1.1"), good.replace(b"WARC-Date", b"Date"), b""):
        with pytest.raises(archives.ArchiveError):
            archives.parse_record(bad)
    frames = archives.zstandard.ZstdCompressor(write_checksum=True).compress(good)
    assert list(archives.records_of(frames * 3)) == [good] * 3
    with pytest.raises(archives.ArchiveError):
        list(archives.records_of(frames + frames[:-9]))

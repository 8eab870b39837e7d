"""Packing, mixing, vector search and web archives on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from flowlens.llm import mixing, neighbours, packing, warc
from flowlens.llm.queries import tokenizer_ranks
from flowlens.session import run_folder


def test_lengths_are_packed_tightly():
    pick = random.Random(1)
    histogram = {n: pick.randrange(1, 40) for n in pick.sample(range(1, 2049), 700)}
    slots = packing.pack_lengths(histogram)
    filled: dict[int, list[tuple[int, int]]] = {}
    for length, first, end, sequence, offset in slots:
        for nth in range(end - first):
            filled.setdefault(sequence + nth, []).append((offset, length))
    assert sum(map(len, filled.values())) == sum(histogram.values())
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    tokens = sum(n * c for n, c in histogram.items())
    assert tokens > 0.98 * 2048 * len(filled)


def test_pieces_cover_every_document_once(spark):
    texts = [None, "", "one", "two words, <|endoftext|> 3!", "né 😀\t\n x" * 900, "same", "same", " "]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, length long").repartition(3)
    rows = packing.pack(docs, tokenizer_ranks(), max_tokens=64).collect()
    encoder = packing.tokenizer(tokenizer_ranks())
    for i, text in enumerate(texts):
        ids = np.array([*encoder.encode_ordinary(text or ""), 1], dtype="<u4")
        at = 0
        for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    for (s, o, n), (s2, o2, _) in zip(places, places[1:]):
        assert o2 == (o + n if s == s2 else 0)
    assert packing.pack(docs.limit(0), tokenizer_ranks()).count() == 0


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", "1", 100), ("a", "x", "2", 900), ("a", "y", "1", 1000),
                                    ("b", "x", "1", 2000)], "domain string, lang string, source string, "
                                                            "tokens long")
    found = {r[:3]: r["share"] for r in mixing.budgets(leaves, 3200.0, 0.0, 1).collect()}
    # Equal weights: each domain may use 1600, each language of "a" 800, and source 1 only 100.
    assert found == {("a", "x", "1"): 100, ("a", "x", "2"): 700, ("a", "y", "1"): 800,
                     ("b", "x", "1"): 1600}
    more = {r[:3]: r["share"] for r in mixing.budgets(leaves, 3900.0, 0.0, 1).collect()}
    # Domain "b" takes its half of 3900 less than "a" can't hold more than 2000 in all.
    assert more[("b", "x", "1")] == 1950 and sum(more.values()) == 3900


def test_stated_shares_are_met(spark):
    leaves = spark.createDataFrame(
        [(d, lang, s, 1000 + 500 * i) for i, (d, lang, s) in enumerate(
            (d, lang, s) for d in "ab" for lang in ("x", "y") for s in "123")],
        "domain string, lang string, source string, tokens long")
    targets = spark.createDataFrame([(None, None, "1", 0.3), (None, "x", None, 0.5), ("a", "y", "2", 0.0)],
                                    "domain string, lang string, source string, weight double")
    found = mixing.budgets(leaves, 9000.0, 0.7, 4, targets).collect()
    assert abs(sum(r["share"] for r in found) - 9000) < 1e-3
    assert abs(sum(r["share"] for r in found if r["source"] == "1") - 2700) < 1e-3
    assert abs(sum(r["share"] for r in found if r["lang"] == "x") - 4500) < 1e-3
    assert ("a", "y", "2") not in {r[:3] for r in found} and len(found) == 11


def test_epochs_repeat_small_sources_and_keep_every_text(spark):
    rows = [(i, "w" * 400, "aa", "big" if i % 10 else None, 5) for i in range(500)] + [
        (900, None, None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epochs int")
    mixed = mixing.mix(docs, smoothing=0.5, max_epochs=3)
    assert mixed.columns == [*docs.columns, "epoch"]
    count = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert len(count) == 501 and max(count.values()) <= 3
    half = mixing.mix(docs, budget=25_000, smoothing=1.0, max_epochs=1)
    assert abs(half.count() - 250) <= 3 and half.select("doc_id").distinct().count() == half.count()
    assert mixing.mix(docs.limit(0)).count() == 0
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert mixing.mix(nameless, smoothing=1.0, max_epochs=1).count() == 501


def test_neighbours_reach_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 300)
    random_numbers = np.random.default_rng(2)
    values = random_numbers.normal(size=(3000, 12)).astype(np.float32)
    values[100:1100] = values[100]
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(values)]
    odd = [(9000, None, 1.0), (9100, [0.0] * 12, 1.0), (9200, [float("nan")] * 12, 1.0),
           (9300, [None] * 12, 1.0), (None, values[0].tolist(), 1.0), (9400, [1.0], 1.0), (9500, [], 1.0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score double")
    found: dict[int, list] = {}
    for r in neighbours.search(table, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 3000, 100))
    right = 0
    for query, near in found.items():
        far = np.sqrt(((values.astype(float) - values[query].astype(float)) ** 2).sum(1))
        far[query] = np.inf
        best = np.lexsort((np.arange(3000), far))[:10]
        assert [n[0] for n in sorted(near)] == list(range(1, 11))
        assert all(abs(far[v] - s) < 1e-9 for _, v, s in near)
        right += len({v for _, v, _ in near} & set(best.tolist()))
    assert right >= 0.95 * 300
    assert neighbours.search(table.where("vec_id >= 9000"), F.lit(True)).count() == 0


def test_neighbours_around_a_very_common_vector(spark):
    random_numbers = np.random.default_rng(5)
    values = random_numbers.normal(size=(30_000, 8)).astype(np.float32)
    values[::3] = 0.01
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(values)), "embedding": list(values)}))
    found: dict[int, list] = {}
    for r in neighbours.search(table, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 30_000, 100))
    right = 0
    for query, near in found.items():
        far = np.sqrt(((values.astype(float) - values[query].astype(float)) ** 2).sum(1))
        far[query] = np.inf
        best = np.lexsort((np.arange(len(values)), far))[:10]
        assert [n[0] for n in sorted(near)] == list(range(1, 11))
        right += len({v for _, v, _ in near} & set(best.tolist()))
    assert right >= 0.95 * 10 * len(found)


def test_far_vectors_have_full_results(spark):
    # Four vectors far from all others fill a list of their own; their further neighbours are elsewhere.
    random_numbers = np.random.default_rng(6)
    values = random_numbers.normal(size=(4000, 8)).astype(np.float32)
    values[:4] += 1000
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(values)), "embedding": list(values)}))
    rows = neighbours.search(table, F.col("vec_id") < 4, neighbours=150).groupBy("query_id").count().collect()
    assert sorted(tuple(r) for r in rows) == [(i, 150) for i in range(4)]


def test_archives_return_what_was_written(spark):
    long = "<p>é</p>" * 200
    rows = [(1, "https://www.a.org/x?y=1", long, "z"), (2, "http://a.org/x?y=1", long, "z"),
            (3, None, None, "z"), (4, "", "", "z"), (5, "https://b.a.org/ü ü\r\nx", "short", "z"),
            (6, "https://b.a.org/", "short", "z"), (7, "http://[bad", long + "!", "z"),
            (8, "https://a.org/x?y=1", long, "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, file string")
    found = {r["page_id"]: r for r in warc.archive_and_read(pages).collect()}
    assert sorted(found) == list(range(1, 9))
    for page, _, html, _ in rows:
        payload = (html or "").encode()
        r = found[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (
            len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (
            ("revisit", 8) if page in (1, 2) else ("response", None))
    assert warc.archive_and_read(pages.limit(0)).count() == 0


def test_archived_pages_without_or_with_repeated_ids(spark):
    long, other = "<p>a</p>" * 200, "<p>b</p>" * 300
    rows = [(1, "u", long), (1, "u", "short"), (None, "u", long), (None, "u", other), (9, "u", long),
            (9, "u", other), (2, None, other)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r["page_id"] or 0, r["payload_bytes"], r["record_type"], r["refers_to"] or 0)
                   for r in warc.archive_and_read(pages).collect())
    assert found == [(0, 1600, "response", 0), (0, 2400, "response", 0), (1, 5, "response", 0),
                     (1, 1600, "revisit", 9), (2, 2400, "revisit", 9), (9, 1600, "response", 0),
                     (9, 2400, "response", 0)]


def test_lookup_finds_single_addresses(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    pages = spark.range(200).select(F.col("id").alias("page_id"), F.format_string(
        "https://h%d.example.org/%d", F.col("id") % 9, "id").alias("url"), F.lit("x").alias("html"))
    folder = run_folder(spark, "archive")
    files = warc.build_index(warc.write(pages, folder), folder)
    wanted = spark.createDataFrame([(warc.url_key("https://h3.example.org/30"), "30"),
                                    ("nobody)/", "1")], "url_key string, page string")
    got = warc.fetch(warc.lookup(wanted, files, folder), folder).collect()
    assert [(r["page"], bytes(r["payload"])) for r in got] == [("30", b"x")]


def test_captures_of_one_key_fill_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 2)
    monkeypatch.setattr(warc, "FOUND_ROWS", 3)
    rows = [(None, None, f"a{i}") for i in range(9)] + [(None, "http://a.org/", f"b{i}") for i in range(7)]
    rows += [(5, "http://b.org/", "c")] * 5 + [(i, "http://b.org/", f"d{i}") for i in range(10, 20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r["page_id"] or 0, r["payload_digest"]) for r in warc.archive_and_read(pages).collect())
    assert found == sorted((i or 0, hashlib.sha1(h.encode()).hexdigest()) for i, _, h in rows)

"""Language, near-duplicate, quality, personal-data, toxicity and licence operators on small rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from flowlens.llm import language, licenses, pii, quality, simhash, toxicity

WORDS = {"aa": "lomi kasu tere vola nipo rega", "bb": "schunk wrilt thrapp glonst blemf drask"}


def made_texts(count: int, seed: int = 3) -> list[tuple[int, str, str]]:
    """(id, text, label) in two invented languages."""
    pick = random.Random(seed)
    return [(i, " ".join(pick.choice(WORDS[lang].split()) for _ in range(12)), lang)
            for i in range(count) for lang in [pick.choice(["aa", "bb"])]]


def test_language_learns_and_marks_texts_without_letters(spark):
    rows = [(i, t, lang, "clash") for i, t, lang in made_texts(120)]
    rows += [(900, None, "aa", "x"), (901, "", "bb", "x"), (902, "123 ... 7", "aa", "x"),
             (903, rows[0][1], None, None), (904, rows[0][1] * 3000, "aa", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language.fit(docs, F.col("doc_id") % 3 != 0)
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["language"]["lang"] == lang for i, _, lang in made_texts(120))
    assert [found[i]["language"]["lang"] for i in (900, 901, 902)] == ["und"] * 3
    assert found[904]["language"]["lang"] == rows[0][2] and found[904]["score"] == "x"
    assert all(0 <= r["language"]["score"] <= 1 for r in found.values())


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    model = language.fit(docs, F.lit(True))
    assert language.identify(docs, model).first()["language"]["lang"] == "und"


def test_every_label_is_learned(spark):
    rows = [(i, chr(0x4E00 + i % 80) * 9, f"l{i % 80:02}") for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs, language.fit(docs, F.lit(True))).collect()
    assert all(r["language"]["lang"] == r["lang"] for r in found)


def test_unlabelled_corpora_keep_their_texts(spark):
    docs = spark.createDataFrame([(1, "abc", None), (2, "12 3", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [
        (1, "abc", None)]


def plain_fingerprint(text: str | None) -> str:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def plain_groups(codes: dict[int, int], distance: int) -> dict[int, int]:
    label = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if bin(codes[a] ^ codes[b]).count("1") <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 20)
    pick = random.Random(8)
    base = [pick.choice(WORDS["aa"].split()) + str(pick.randrange(50)) for _ in range(300)]
    rows = [(i, t) for i, t, _ in made_texts(60)] + [(100, None), (101, ""), (102, " \n"), (103, "Æ A")]
    for i in range(80):
        words = list(base)
        words[pick.randrange(300)] = "other"
        rows.append((200 + i, " ".join(words)))
    rows += [(300, rows[0][1]), (301, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: plain_fingerprint(t) for i, t in rows}
    codes = {i: int(r["fingerprint"], 16) for i, r in found.items()}
    assert {i: r["component_id"] for i, r in found.items()} == plain_groups(codes, 4)
    kept = {r["doc_id"] for r in simhash.keep_first(docs.union(docs.limit(3))).collect()}
    assert kept == set(plain_groups(codes, 4).values())


def test_near_duplicates_without_keys(spark):
    words = [f"w{i}" for i in range(400)]
    near = [" ".join([*words[:i], "other", *words[i + 1:]]) for i in (50, 150, 250)]
    rows = [(None, near[0], "a"), (7, near[1], "b"), (9, near[2], "c"), (None, "alone", "d"),
            (None, "alone", "e"), (3, "x y", "f"), (3, "x y", "g"), (None, None, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string")
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [
        (0, 0), (0, 0), (0, 0), (0, 7), (3, 3), (3, 3), (7, 7), (9, 7)]
    kept = sorted(r["code"] for r in simhash.keep_first(docs).collect())
    assert len(kept) == 4 and kept[0] == "b" and kept[1] in "de" and kept[2] in "fg" and kept[3] == "h"


def test_tree_search_links_what_all_pairs_link():
    pick = np.random.default_rng(4)
    centres = pick.integers(0, 1 << 63, 12, dtype=np.uint64)
    codes = np.unique(np.concatenate([c ^ np.bitwise_or.reduce(
        np.uint64(1) << pick.integers(0, 64, (150, 3), dtype=np.uint64), axis=1) for c in centres]))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    root = simhash.linked_rows(np.zeros(len(codes), dtype=np.int64), codes, 3)
    label = np.arange(len(codes))
    near = np.bitwise_count(codes[:, None] ^ codes) <= 3
    while True:
        new = np.where(near, label, len(codes)).min(1)
        if (new == label).all():
            break
        label = new
    assert (root == label).all()


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if twice[w] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_plain_counts(spark):
    pick = random.Random(2)
    texts = [None, "", " \x0b\n", "a", "é😀 \n é😀 \nb", "x " * 30_000] + [
        "".join(pick.choice(["a ", "b ", "c\n", "$ ", "a b c d e f g h ", "\t"])
                for _ in range(pick.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = {r["doc_id"]: tuple(r[n] for n in names) for r in quality.measures(docs).collect()}
    assert found == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_binomial_bound():
    # 299 good texts without a rejection prove at most 1 % at an error of 5 %; 298 don't.
    assert quality.binomial_upper_bound_holds(0, 299, 0.01, 0.05)
    assert not quality.binomial_upper_bound_holds(0, 298, 0.01, 0.05)
    assert not quality.binomial_upper_bound_holds(10, 299, 0.01, 0.05)


def test_quality_rejects_junk_only_where_proven(spark):
    pick = random.Random(6)
    good = [(i, " ".join(f"{w}{pick.randrange(900)}" for w in WORDS["aa"].split() * 6), "aa")
            for i in range(400)]
    shouting = " ".join(f"{w.upper()}{n}!!" for n, w in enumerate(WORDS["bb"].split() * 6))
    docs = spark.createDataFrame(good + [(900, shouting, "aa"), (901, shouting, "rare"),
                                         (902, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(400)] + [(900, 0), (901, None)],
                                   "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(docs, labels).collect()}
    assert all(kept[i] for i in range(400))
    assert (kept[900], kept[901], kept[902]) == (False, True, False)


def test_every_stratum_has_a_cutoff(spark):
    figures = spark.range(80 * 500).select(
        F.concat(F.lit("l"), F.col("id") % 80).alias("stratum"), F.lit(0.1).alias("severity"))
    assert quality.thresholds(figures).count() == 80


def plain_spans(text: str | None) -> list[tuple]:
    def luhn(digits):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0

    text, out = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def test_strict_spans_equal_plain_patterns(spark):
    pick = random.Random(5)
    parts = ["@", ".", "a", "b-", "+", "1", "22", "555", "4111111111111111", " ", "-", "(", ")", "_",
             "é", "😀", "x@y.z", "1.2.3.4", "+1 (555) 123-4567", "", "%", "4111-1111 1111 1111",
             "\n", "a@b.c+d@e.f", "0300"]
    texts = [None, ""] + ["".join(pick.choice(parts) for _ in range(pick.randrange(25)))
                          for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in docs.withColumn("spans", pii.detected(F.col("text"), None)).collect():
        assert [(s["kind"], s["start"], s["end"]) for s in r["spans"]] == plain_spans(r["text"]), r


def test_very_long_texts_end(spark):
    texts = ["9" * 100_000, "1 " * 50_000, "a." * 50_000, "a" * 100_000, "a@" + "b." * 30_000 + "c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [len(r["s"]) for r in docs.select("doc_id", pii.detected(F.col("text"), None).alias(
        "s")).orderBy("doc_id").collect()]
    assert found == [0, 0, 0, 0, 1]


def test_other_spellings_are_learned_and_redacted(spark):
    pick = random.Random(9)
    rows = [(i, f"word +1 ({pick.randrange(200, 999)}) 555-{pick.randrange(1000, 9999)} and "
                f"key {pick.getrandbits(80):020x}{pick.randrange(10 ** 6, 10 ** 7)} end", "x")
            for i in range(300)]
    rows += [(900, "call (415) 555-1234 now", "x"), (901, None, "x"), (902, "nothing 12 here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    texts = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert len(texts) == len(rows)
    assert "word [PHONE] and key" in texts[0]
    assert texts[900] == "call [PHONE] now"
    assert texts[901] is None and texts[902] == "nothing 12 here"


def test_rare_spellings_are_redacted(spark):
    pick = random.Random(4)
    number = lambda: f"{pick.randrange(10 ** 9, 10 ** 10)}"
    rows = [(i, f"call +{number()} or +33 {pick.randrange(1, 9)} 12 34 {pick.randrange(10, 99)} 78, order "
                f"{number()} key {pick.getrandbits(80):020x}7654321 at 10.{i % 250}.3.{pick.randrange(250)} "
                f"not 10.{pick.randrange(256, 999)}.3.4 card 4111 1111 1111 1111") for i in range(400)]
    odd = {"call 5551234567 now": "call [PHONE] now", "call 06 12 34 56 78 now": "call [PHONE] now",
           "tel 030 12345678.": "tel [PHONE].", "host 2001:db8::1 up": "host [IP] up",
           "card 3782.822463.10005 ok": "card [CARD] ok", "order 5551234567 sent": "order 5551234567 sent",
           "on 2024-01-15 12:30 std::a f :: b": "on 2024-01-15 12:30 std::a f :: b"}
    docs = spark.createDataFrame(rows + [(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in pii.redact(docs).where("doc_id >= 1000").collect()}
    assert {t: found[1000 + i] for i, t in enumerate(odd)} == odd


def test_thresholds_come_from_all_texts(spark):
    # Addresses are in a few texts only, far fewer than the sample of a tenth would need.
    rows = [(i, f"call +1555{i:07} key {i:06}abcdef{i:06}" + (f" a{i}@b.org" if i % 500 == 7 else ""))
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    _, thresholds = pii.fit(docs, max_texts=300)
    assert "phone" in thresholds and "email" in thresholds
    assert pii.chosen_thresholds([("email", 45, 0, 5), ("phone", 45, 900, 900)], 0.98)["email"] <= 0.9


def test_toxicity_on_held_out_rows(spark):
    rows = made_texts(600, seed=11)
    marked = [(i, t + (" you glorp" if i % 4 == 0 else ""), "x") for i, t, _ in rows]
    docs = spark.createDataFrame(marked + [(900, None, "x"), (901, "", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(900, None)],
                                   "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(
        docs, labels, F.col("doc_id") < 400, trees=3).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.3) == (i % 4 == 0) for i in range(400, 600))
    assert right >= 195


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(docs, labels, F.lit(True)).first()["score"] == 0


@pytest.fixture
def tree(spark):
    return spark.createDataFrame([
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/c/x.txt", "text"), (3, "a/b/y.txt", "x\nAll rights reserved.\ny"),
        (4, "a/b/c/COPYING", "This work is licensed under the\nGNU General Public License, version 3."),
        (5, "d/z.txt", None), (6, None, ""), (7, "a/b/w.txt", "my licence to wander"),
        (8, "top.txt", "")], "doc_id long, path string, text string")


def test_licences_amid_other_words_and_neighbouring_versions():
    whole = dict(licenses.whole_texts())
    matcher = licenses.Matcher(licenses.TEMPLATES, licenses.whole_texts())
    apache = "Licensed under the Apache License, Version 2.0."
    free = "modify it under the terms of the GNU General Public License as published by the Free Software Foundation"
    texts = {f"Copyright 2020 Jane Doe and the Foo project authors. {apache} See the docs for more.": "Apache-2.0",
             f"/*! foo v1.2 (c) Jane Doe | {apache} */ var a=1;function b(c){{return c+a}}": "Apache-2.0",
             f"This program is free software; you can redistribute it and/or {free}; version 2.": "GPL-2.0",
             f"This program is free software: you can redistribute it and/or {free}, version 3.": "GPL-3.0",
             "Copyright 2020 Jane Doe. All rights reserved. No part may be copied by anyone.": "proprietary"}
    texts |= {f"Copyright 2020 Jane Doe. All rights reserved.\n\n{text}": name for name, text in whole.items()}
    assert {t[:90]: matcher.licence(t)[1] for t in texts} == {t[:90]: name for t, name in texts.items()}
    assert all(matcher.licence(t)[1] == name for t, name in texts.items())
    assert matcher.licence("She lost her license on the way to the coast.")[0] < licenses.MIN_COSINE


GNU_HEADER = """
# {subject} is free software; you can redistribute it and/or modify
# it under the terms of the GNU {full} Public License as published by
# the Free Software Foundation; either version {version} of the License, or
# (at your option) any later version.
#
# It is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.
"""


@pytest.mark.parametrize("name,full,version", [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")])
def test_usual_headers_of_related_licences(name, full, version):
    matcher = licenses.Matcher(licenses.TEMPLATES, licenses.whole_texts())
    header = GNU_HEADER.format(subject="This program", full=full, version=version)
    assert matcher.licence(header)[1] == f"{name}-or-later"
    assert matcher.licence("int main() { return 0; }\n" * 50 + header.replace("\n# ", " "))[1] == f"{name}-or-later"
    only = header.replace("either version", "version").replace(
        "of the License, or\n# (at your option) any later version.", "only.")
    assert matcher.licence(only)[1] == name


def test_whole_texts_identifiers_and_unknown_relatives():
    whole = dict(licenses.whole_texts())
    matcher = licenses.Matcher(licenses.TEMPLATES, licenses.whole_texts())
    assert {name: matcher.licence(text)[1] for name, text in whole.items()} == {name: name for name in whole}
    between = whole["MIT"] + whole["Apache-2.0"] * 2 + whole["MIT"]
    assert matcher.licence(between)[1] in ("MIT", "Apache-2.0")
    for text, name in {
            "// SPDX-License-Identifier: MIT": "MIT",
            "/* SPDX-License-Identifier: (GPL-2.0-only OR BSD-2-Clause) */": "GPL-2.0-only OR BSD-2-Clause",
            "This program and the accompanying materials are made available under the terms of the Eclipse "
            "Public License v1.0 which accompanies this distribution.": "EPL-1.0",
            "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0"}.items():
        assert matcher.licence(text)[1] == name
    # No template has these versions or variants, so no relative is named instead.
    for text in ("Licensed under CC BY-NC-ND 4.0.", "Licensed under the Apache License, Version 1.1."):
        assert matcher.licence(text)[0] < licenses.MIN_COSINE


def test_licences_come_from_the_nearest_directory(tree):
    found = {r["doc_id"]: (r["license"], r["via"], r["from_directory"])
             for r in licenses.scan(tree).collect()}
    assert found == {
        1: ("MIT", "statement", None), 2: ("GPL-3.0", "inherited", "a/b/c"),
        3: ("proprietary", "statement", None), 4: ("GPL-3.0", "statement", None),
        5: (None, None, None), 6: (None, None, None), 7: ("MIT", "inherited", "a"),
        8: (None, None, None)}

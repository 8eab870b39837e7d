"""Licence scan: statements matched to templates, then inherited down the directory tree.

Statements anywhere in a file, also amid other words, and whole licence texts are compared with known
wordings by the cosine of sparse TF-IDF vectors.  The words that tell relatives apart (version, Lesser,
Affero, "any later version", NonCommercial and the like) must agree besides.  An SPDX identifier counts as
written.  A file without a statement of its own takes the licence of
the nearest directory above it that has a licence file.

Defined results: a NULL or empty text has no statement; a NULL path inherits nothing; of several
licence files in a directory the best match counts, ties going to the smaller licence name.
"""

from __future__ import annotations

import math
import pkgutil
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import stored

#: Usual wordings: licence name and statement.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use "
                   "this file except in compliance with the License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are met."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0."),
    ("EPL-1.0", "All rights reserved. This program and the accompanying materials are made available "
                "under the terms of the Eclipse Public License v1.0 which accompanies this "
                "distribution."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of "
                "the Eclipse Public License 2.0 which is available at "
                "https://www.eclipse.org/legal/epl-2.0."),
    ("EPL-2.0", "Licensed under the Eclipse Public License, version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("proprietary", "All rights reserved."),
]
#: The GNU licences share their wordings: short name, full name and versions.
GNU_LICENCES = [("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")),
                ("AGPL", "Affero General", ("3",))]


def _gnu_templates() -> list[tuple[str, str]]:
    templates = []
    for short, full, versions in GNU_LICENCES:
        for version in versions:
            name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            grant = (f"This program is free software: you can redistribute it and/or modify it under the "
                     f"terms of the GNU {full} Public License as published by the Free Software Foundation, ")
            templates += [
                (name, f"This work is licensed under the GNU {full} Public License, version {version}."),
                (name, f"{grant}version {version}."),
                (f"{name}-or-later", f"{grant}either version {version} of the License, or (at your option) "
                                     f"any later version.")]
    return templates


TEMPLATES += _gnu_templates()
#: Words that tell relatives of one family apart, by a word that names the family.
VARIANTS = {"gnu": {"affero", "lesser", "later"}, "cc": {"nc", "sa", "nd"},
            "commons": {"noncommercial", "sharealike", "noderivatives", "noderivs"}}
VERSION = re.compile(r"v?([0-9])(?:\.0|(\.[0-9]))?")
#: Words beyond a template's length in which its version or variant may still stand.
MARGIN = 8
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]+(?: (?:AND|OR|WITH) [A-Za-z0-9.+-]+)*)")
CUE = re.compile(r"licen[sc]|copyright|rights reserved|redistribut|permission is", re.I)
TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)?")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([.-][^/]*)?$"
MIN_COSINE = 0.6
#: From this cosine on, a whole licence text counts before any single statement in it.
WHOLE_COSINE = 0.9
CUE_WORD = re.compile(r"licen[sc]|copyright|reserved|redistribut|permission")
#: Licences whose full text comes with the package.
WHOLE_TEXTS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1",
               "LGPL-3.0", "MIT", "MPL-2.0")


def whole_texts() -> list[tuple[str, str]]:
    """Licence names and full texts."""
    texts = {name: pkgutil.get_data("flowlens.llm", f"licence_texts/{name}.txt").decode()
             for name in WHOLE_TEXTS}
    # Apart from its name and one section, this licence repeats its sister's text.
    texts["AGPL-3.0"] = re.sub("(?i)GNU General", "GNU Affero General", texts["GPL-3.0"])
    return list(texts.items())


def _telling(words: list[str]) -> set[str]:
    """Version numbers and variant words, versions without a leading v or an ending .0."""
    versions = {m[1] + (m[2] or "") for m in map(VERSION.fullmatch, words) if m}
    return versions | set(words) & set().union(*VARIANTS.values())


class Evidence:
    """What must and must not stand near a template's words, however alike the rest is."""

    def __init__(self, text: str):
        words = TERM.findall(text.lower())
        self.needed = _telling(words)
        self.barred = set().union(*[VARIANTS[w] for w in VARIANTS if w in words]) - self.needed

    def agrees(self, near: set[str]) -> bool:
        return self.needed <= near and not self.barred & near


def _terms(text: str) -> Counter:
    return _counted(TERM.findall(text.lower()))


def _counted(words: list[str]) -> Counter:
    return Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])])


class Matcher:
    """Best template by TF-IDF cosine; inverse frequencies are those among the templates."""

    def __init__(self, templates: list[tuple[str, str]], whole: list[tuple[str, str]] = ()):
        counted = [(name, _terms(text)) for name, text in templates]
        seen = Counter(t for _, terms in counted for t in terms)
        self.rare = {t: 1 + math.log((1 + len(counted)) / (1 + n)) for t, n in seen.items()}
        self.unknown = 1 + math.log(1 + len(counted))
        self.templates = [(name, *self._vector(terms)) for name, terms in counted]
        self.evidence = [Evidence(text) for _, text in templates]
        #: Where each cue word stands: (template, its place, the template's length in words).
        self.places: dict[str, list[tuple[int, int, int]]] = {}
        for nth, (_, text) in enumerate(templates):
            words = TERM.findall(text.lower())
            for at, word in enumerate(words):
                if CUE_WORD.search(word):
                    self.places.setdefault(word, []).append((nth, at, len(words)))
        self.whole = []
        for name, text in whole:
            words = TERM.findall(text.lower())
            self.whole.append((name, *self._vector(_counted(words)), words[:6], len(words)))

    def _vector(self, terms: Counter) -> tuple[dict[str, float], float]:
        vector = {t: n * self.rare.get(t, self.unknown) for t, n in terms.items()}
        return vector, math.sqrt(sum(v * v for v in vector.values()))

    def best(self, text: str) -> tuple[float, str]:
        words = TERM.findall(text.lower())
        vector, size = self._vector(_counted(words))
        near = _telling(words)
        return max(((sum(v * vector.get(t, 0.0) for t, v in known.items()) / (size * length), name)
                    for (name, known, length), evidence in zip(self.templates, self.evidence)
                    if size and evidence.agrees(near)), default=(0.0, ""))

    def _cosine(self, words: list[str], known: dict[str, float], length: float) -> float:
        vector, size = self._vector(_counted(words))
        return sum(v * known.get(t, 0.0) for t, v in vector.items()) / (size * length) if size else 0.0

    def amid(self, words: list[str]) -> set[tuple[float, str]]:
        """Cosines of each template with the words that lie like it around a cue word they share."""
        windows = {(nth, max(0, at - place), at - place + size) for at, word in enumerate(words)
                   for nth, place, size in self.places.get(word, ())}
        return {(self._cosine(words[start:end], *self.templates[nth][1:]), self.templates[nth][0])
                for nth, start, end in windows
                if self.evidence[nth].agrees(_telling(words[start:end + MARGIN]))}

    def entire(self, words: list[str]) -> set[tuple[float, str]]:
        """Cosines of whole licence texts with all words and with those from their opening words on."""
        found = set()
        for name, known, length, opening, size in self.whole:
            starts = [at for at, word in enumerate(words) if word == opening[0]
                      and words[at:at + len(opening)] == opening and 2 * (len(words) - at) > size]
            pieces = [words[at:at + size] for at in starts]
            # Sister licences differ in little but their title.
            titled = opening[0] != "gnu" or " ".join(opening) in " ".join(words[:100])
            if size < 2 * len(words) < 4 * size and titled:
                pieces.append(words)
            found |= {(self._cosine(piece, known, length), name) for piece in pieces}
        return found

    def licence(self, text: str | None) -> tuple[float, str]:
        """The best match in a text: declared identifiers, then whole licences, reserved rights last."""
        if not isinstance(text, str) or not CUE.search(text):
            return 0.0, ""
        declared = SPDX.search(text)
        if declared:
            return 1.0, declared[1]
        lines = [x for x in text.split("\n") if CUE.search(x)]
        words = TERM.findall(text.lower())
        entire = [x for x in self.entire(words) if x[0] >= WHOLE_COSINE]
        if entire:
            return max(entire)
        # A long wording wraps over lines, so they are also compared taken together.
        found = self.amid(words) | {self.best(x) for x in (*lines, " ".join(lines))}
        return max(found, key=lambda x: (x[0] >= MIN_COSINE and x[1] != "proprietary", *x))


def statements(text: Column, templates: list[tuple[str, str]] | None = None) -> Column:
    """struct(license, score) of the best-matching statement in each whole text, or NULLs."""
    matcher = Matcher(templates) if templates else Matcher(TEMPLATES, whole_texts())

    @F.pandas_udf("license string, score double")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                score, name = matcher.licence(text)
                rows.append((name, score) if score >= MIN_COSINE else (None, None))
            yield pd.DataFrame(rows, columns=["license", "score"])

    return match.asNondeterministic()(text)


def scan(files: DataFrame, key: str = "doc_id", path: str = "path", text: str = "text",
         templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """(key, path, license, via, score, from_directory) for every row of ``files``.

    ``via`` is ``statement``, ``inherited`` or NULL.  Inheritance is worked out once for each
    directory, not for each file.
    """
    found = stored(files.sparkSession, files.select(
        F.col(key).alias("key"), F.col(path).alias("path"),
        F.regexp_replace(F.col(path), "/?[^/]*$", "").alias("directory"),
        statements(F.col(text), templates).alias("own")), "licence-statements")
    given = found.where(F.col("path").rlike(LICENCE_FILE) & F.col("own.license").isNotNull()).groupBy(
        F.col("directory").alias("from_directory")).agg(
        F.min(F.struct(-F.col("own.score"), F.col("own.license").alias("license"))).alias("top"))
    directories = found.where(F.col("own.license").isNull() & F.col("path").isNotNull()).select(
        "directory").distinct()
    parts = F.split("directory", "/")
    above = directories.select("directory", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
            n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("at")))).alias("up"))
    nearest = above.join(given, F.col("up.at") == F.col("from_directory")).groupBy("directory").agg(
        F.max(F.struct("up.depth", "from_directory", "top.license")).alias("near"))
    own = F.col("own.license")
    return found.join(nearest, "directory", "left").select(
        F.col("key").alias(key), F.col("path").alias(path),
        F.coalesce(own, "near.license").alias("license"),
        F.when(own.isNotNull(), "statement").when(F.col("near").isNotNull(), "inherited").alias("via"),
        "own.score", F.when(own.isNull(), F.col("near.from_directory")).alias("from_directory"))

"""Personal data: candidate spans, boosted trees and calibrated thresholds, all in SQL expressions.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers whose checks
pass; those are always reported.  Further, looser generators propose spans in other spellings
(digits in any grouping or in one run, "name (at) host", IPv6).  Gradient-boosted trees, trained on
candidates that pass or fail the checks, judge these by format and context; a threshold per kind,
calibrated on the candidates of all texts but those trained on, selects what is reported as well.
IPv6 addresses are told by their form alone.

Texts are matched whole.  Patterns repeat single characters only, never groups, so matching takes
neither deep recursion nor quadratic time on very long texts.  Positions count code points.

Defined results: a NULL text counts as empty; repeated rows are treated alike; where the sample
holds no failing or no passing candidate, only strict spans and IPv6 addresses are reported.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import stored

KINDS = ("email", "ip", "card", "phone")
#: Stand-ins for a blank, a hyphen and a dot that join characters of one match.
BLANK, HYPHEN, DOT = "\ue000", "\ue001", "\ue002"
LOCAL = rf"A-Za-z0-9._%+{DOT}-"
STRICT = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++{DOT}[A-Za-z0-9{DOT}-]++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": rf"[0-9][0-9{BLANK}{HYPHEN}]++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"[A-Za-z0-9._%+-]{1,64} ?[\[({] ?(?i:at|@) ?[\])}] ?[A-Za-z0-9-]{1,63}"
             r"(?: ?(?:\.|[\[({] ?(?i:dot) ?[\])}]) ?[A-Za-z0-9-]{1,63}){1,4}",
    "ip": r"(?<![0-9A-Za-z:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[A-Fa-f:]{0,35}[0-9])"
          r"(?=[0-9A-Fa-f:]{0,35}::)(?![0-9A-Fa-f:]{0,35}::[0-9A-Fa-f:]{1,35}::)(?:[0-9A-Fa-f]{0,4}:){2,7}(?:[0-9A-Fa-f]{1,4}|(?<=::)))"
          r"(?![0-9A-Za-z]|:[0-9A-Za-z:])",
    "card": r"(?<![0-9A-Za-z])[0-9]{2,7}(?:[ ./_-]{1,2}[0-9]{2,7}){1,7}(?![0-9A-Za-z])",
    # A date in front of other digits isn't a phone number.
    "phone": r"(?<![0-9A-Za-z.+-])(?!(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-])"
             r"(?![0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})"
             r"(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]{0,2}(?<![0-9])[0-9]{2,9}){1,6}(?![0-9A-Za-z])",
}
#: How many digits a loose spelling has.
LOOSE_DIGITS = {"card": (13, 19), "phone": (9, 15)}
#: Other runs with many digits: phone numbers as well as keys and serial numbers.
NUMBERS = r"(?<![0-9A-Za-z])[0-9A-Za-z]{0,40}[0-9]{4}[0-9A-Za-z]{0,40}"
CUES = {"email": "(?i)mail|contact|write", "ip": r"(?i)\bip\b|host|address|server",
        "card": "(?i)card|visa|pay|credit", "phone": "(?i)phone|tel|call|mobile|fax"}
CONTEXT = 24
SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str) -> Column:
    """All matches from left to right with their positions and some context.

    Lengths of the gaps between matches and of the matches add up to the positions.
    """
    both = F.struct(F.split(text, pattern, -1).alias("gaps"),
                    F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))

    def placed(x: Column) -> Column:
        gaps, hits = x["gaps"], x["hits"]
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def step(so_far: Column, hit: Column) -> Column:
            nth = F.size(so_far["spans"])
            begin = so_far["at"] + F.length(F.get(gaps, nth))
            end = begin + F.length(hit)
            return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(F.struct(
                begin.alias("start"), end.alias("end"), hit.alias("value"),
                F.right(F.get(gaps, nth), F.lit(CONTEXT)).alias("before"),
                F.left(F.get(gaps, nth + 1), F.lit(CONTEXT)).alias("after")))).alias("spans"))

        return F.aggregate(hits, start, step, lambda x: x["spans"])

    return _let(both, placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the payment-card checksum."""
    return _let(F.reverse(_digits(value)), lambda d: F.aggregate(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(d), F.lit(1))), lambda at: _let(
            F.coalesce(d.substr(at, F.lit(1)).try_cast("int"), F.lit(0)) * (2 - at % 2),
            lambda n: F.when(n > 9, n - 9).otherwise(n))),
        F.lit(0), lambda a, x: a + x) % 10 == 0)


def _passes(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(
            "^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$"))
    if kind == "card":
        # Long runs of digits fail by their length before any checksum.
        return F.when(size.between(13, 19), _luhn(value)).otherwise(False)
    return size.between(9, 15)


def _joined(text: Column, kind: str) -> Column:
    """The text with stand-ins, each as long as what it replaces, as the strict pattern needs."""
    if kind == "email":
        return F.regexp_replace(text, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", DOT)
    if kind == "card":
        return F.regexp_replace(F.regexp_replace(text, "(?<=[0-9]) (?=[0-9])", BLANK),
                                "(?<=[0-9])-(?=[0-9])", HYPHEN)
    return text


#: What a text must contain for a pattern to match at all; most texts are done after this.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9](?:[ -]?[0-9]){12}",
         "phone": r"\+[0-9]"}
LOOSE_NEEDS = {"email": r"(?i)[\[({] ?(?:at|@) ?[\])}]", "ip": "[0-9A-Fa-f]:[0-9A-Fa-f]",
               "card": "[0-9]{2}[ ./_-]{1,2}[0-9]{2}", "phone": r"[0-9]\)?[ ./-]{0,2}[0-9]{2}"}


def _found(text: Column, needs: str, matches: Column) -> Column:
    return F.when(text.rlike(needs), matches).otherwise(F.array().cast(SPAN))


def proposals(text: Column) -> Column:
    """Array of (kind, source, start, end, value, before, after) for a text column.

    ``source`` is ``passed`` or ``failed`` for strict matches by their checks, ``loose`` for
    other spellings, ``number`` for further runs of 9 to 19 digits and ``other`` for those with
    letters or of another length.
    """
    clean = F.when(text.rlike(f"[{BLANK}{HYPHEN}{DOT}]"), F.regexp_replace(
        text, f"[{BLANK}{HYPHEN}{DOT}]", "\ufffd")).otherwise(F.coalesce(text, F.lit("")))

    def marked(spans: Column, kind: Callable, source: Callable) -> Column:
        return F.transform(spans, lambda s: F.struct(
            kind(s).alias("kind"), source(s).alias("source"), s["start"].alias("start"),
            s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before"),
            s["after"].alias("after")))

    def every(t: Column) -> Column:
        parts = []
        for kind in KINDS:
            parts.append(marked(
                _found(t, NEEDS[kind], _matches(_joined(t, kind), STRICT[kind])),
                lambda s, k=kind: F.lit(k),
                lambda s, k=kind: F.when(_passes(k, s["value"]), "passed").otherwise("failed")))
            loose = _found(t, LOOSE_NEEDS[kind], _matches(t, LOOSE[kind]))
            if kind in LOOSE_DIGITS:
                fewest, most = LOOSE_DIGITS[kind]
                loose = F.filter(loose, lambda s: F.length(_digits(s["value"])).between(fewest, most))
            parts.append(marked(loose, lambda s, k=kind: F.lit(k), lambda s: F.lit("loose")))
        parts.append(marked(_found(t, "[0-9]{4}", _matches(t, NUMBERS)),
                            lambda s: F.when(F.length(_digits(s["value"])) > 12, "card").otherwise(
                                "phone"), lambda s: F.when(
                                    s["value"].rlike("^[0-9]{9,19}$"), "number").otherwise("other")))
        return F.concat(*parts)

    return _let(clean, every)


def _cued(span: Column) -> Column:
    """Whether a word that announces the span's kind stands before it."""
    cue = F.lit(False)
    for kind, words in CUES.items():
        cue = cue | ((span["kind"] == kind) & span["before"].rlike(words))
    return cue


def figures(span: Column) -> Column:
    """What the trees see of a candidate: format and context, not the strict anchors."""
    value = span["value"]
    digits = F.length(_digits(value))
    groups = F.size(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)))
    letters = F.length(F.regexp_replace(value, "[^A-Za-z]", ""))
    kinds = [(span["kind"] == k).cast("double") for k in KINDS]
    return F.array(*kinds, *[c.cast("double") for c in (
        digits, F.length(F.ltrim(value, F.lit("+"))), groups, letters,
        F.when(digits.between(13, 19), _luhn(value)).otherwise(False),
        span["before"].rlike("[0-9A-Za-z]$"), span["after"].rlike("^[0-9A-Za-z]"), _cued(span))])


def _labelled(docs: DataFrame, text: str, key: str) -> DataFrame:
    """(key, kind, figures, label) of the candidates whose label is known.

    Those that pass their checks are positive.  Failing ones are negative, and so are other numbers,
    save for plain ones after a word such as "call", which may be personal.
    """
    spans = docs.select(F.col(key).alias("key"), F.explode(F.filter(
        proposals(F.col(text)), lambda s: s["source"].isin("passed", "failed", "other") | (
            (s["source"] == "number") & ~_cued(s)))).alias("span"))
    return spans.select("key", F.col("span.kind").alias("kind"), figures(F.col("span")).alias(
        "figures"), (F.col("span.source") == "passed").cast("int").alias("label"))


def _tree_column(lines: list[str], feature: Column) -> Column:
    """One regression tree, printed as nested If and Else lines, as a CASE expression."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    index, limit = re.match(r"If \(feature (\d+) <= ([^)]+)\)", line).groups()
    low = _tree_column(lines, feature)
    lines.pop(0)
    return F.when(F.get(feature, F.lit(int(index))) <= float(limit), low).otherwise(
        _tree_column(lines, feature))


def fit(docs: DataFrame, text: str = "text", key: str = "doc_id", max_texts: int = 20_000,
        precision: float = 0.98, trees: int = 12, depth: int = 3):
    """Train on a bounded sample; returns (score expression, threshold per kind) or None.

    The trees learn from three quarters of the candidates in at most about ``max_texts`` texts,
    picked by a hash of ``key``.  All other candidates of all texts set the thresholds: each kind's
    is the lowest at which precision reaches ``precision``.  A kind without any that passed its
    checks takes the threshold of all kinds together.
    """
    spark = docs.sparkSession
    share = min(1.0, max_texts / max(docs.count(), 1))
    draw = F.pmod(F.xxhash64(F.lit("pii sample"), F.col(key)), F.lit(1 << 20))
    picked = draw < int(share * (1 << 20))
    held = F.pmod(F.xxhash64(F.lit("held"), "key", "figures"), F.lit(4)) == 0
    rows = stored(spark, _labelled(docs.where(picked), text, key), "pii-candidates").withColumn(
        "features", array_to_vector("figures"))
    train = rows.where(~held)
    if train.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, seed=3).fit(train)
    printed = [[line for line in t.toDebugString.split("\n")[1:] if line.strip()]
               for t in model.trees]

    def score(feature: Column) -> Column:
        margin = sum((_tree_column(list(lines), feature) * weight
                      for lines, weight in zip(printed, model.treeWeights)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    # The sample's held-out candidates are stored already; the other texts are read here.
    others = _labelled(docs.where(~picked), text, key) if share < 1 else rows.limit(0)
    tested = rows.where(held).select("kind", "figures", "label").unionByName(
        others.select("kind", "figures", "label"))
    bins = tested.groupBy("kind", F.floor(score(F.col("figures")) * 50).alias("bin")).agg(
        F.sum("label").alias("right"), F.count("*").alias("all")).collect()
    return score, chosen_thresholds([tuple(r) for r in bins], precision)


def chosen_thresholds(bins: list[tuple[str, int, int, int]], precision: float) -> dict[str, float]:
    """The threshold of each kind from counts (kind, score bin, right, all)."""
    thresholds = {}
    for kind in KINDS:
        own = [b for b in bins if b[0] == kind]
        if not sum(b[2] for b in own):
            own = bins
        for cut in range(49, 24, -1):
            above = [b for b in own if b[1] >= cut]
            if above and sum(b[2] for b in above) >= precision * sum(b[3] for b in above):
                thresholds[kind] = cut / 50
    return thresholds


def detected(text: Column, model) -> Column:
    """Array of (kind, source, start, end) by kind and start: strict spans and selected others.

    A further candidate that overlaps a strict span is left out, and so is a plain number within
    another spelling.
    """
    def chosen(spans: Column) -> Column:
        strict = F.filter(spans, lambda s: s["source"] == "passed")
        if model is None:
            return F.filter(spans, lambda s: (s["source"] == "passed") | (
                (s["source"] == "loose") & (s["kind"] == "ip")))
        score, thresholds = model
        limit = F.create_map(*[F.lit(x) for k in KINDS for x in (k, thresholds.get(k, 2.0))])
        others = F.filter(spans, lambda s: s["source"].isin("loose", "number") & ~F.exists(
            spans, lambda b: ((b["source"] == "passed") | (
                (b["source"] == "loose") & (s["source"] == "number"))) & (
                b["start"] < s["end"]) & (s["start"] < b["end"])))
        return F.concat(strict, F.filter(others, lambda s: (s["kind"] == "ip") | (_let(
            figures(s), lambda f: score(f)) >= limit[s["kind"]])))

    order = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    return F.transform(F.sort_array(F.transform(_let(proposals(text), chosen), lambda s: F.struct(
        order[s["kind"]].alias("order"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"), s["source"].alias("source")))), lambda s: F.struct(
            s["kind"].alias("kind"), s["source"].alias("source"), s["start"].alias("start"),
            s["end"].alias("end")))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    by_start = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(
            s["start"] < done["at"], done["out"]).otherwise(F.concat(
                done["out"], text.substr(done["at"] + 1, s["start"] - done["at"]), F.lit("["),
                F.upper(s["kind"]), F.lit("]"))).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        by_start, start, step,
        lambda d: F.concat(d["out"], text.substr(d["at"] + 1, F.length(text)))))


def find(docs: DataFrame, text: str = "text", key: str = "doc_id",
         into: str = "spans") -> DataFrame:
    """``docs`` with the detected spans in a new column; trains on ``docs`` first."""
    return docs.withColumn(into, detected(F.col(text), fit(docs, text, key)))


def redact(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns and rows unchanged."""
    spans = detected(F.col(text), fit(docs, text, key))
    return docs.withColumn(text, F.transform(F.array(spans), lambda s: redacted(
        F.col(text), s))[0])

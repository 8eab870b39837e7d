"""Quality rules with risk-controlled thresholds, on built-in column functions only.

Each whole text gets a few rule figures (repeated windows, repeated lines, symbols, capitals and
so on); the worst of them, relative to its rule's scale, is the text's severity.  In every stratum
a labelled holdout decides how strict the cutoff on severity may be: the strictest whose exact
binomial upper bound on falsely rejected good texts stays within the allowed share, with the error
probability divided among the strata.

Defined results: a NULL or empty text has no words and fails the base rules; a stratum with too
few labelled good texts to prove any cutoff gets none, so that its texts fail by base rules only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import stored

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
WINDOW = 8
#: A rule's figure relative to the value at which it starts to look like junk; higher is worse.
RULES = (
    "n_repeat_words / greatest(n_words, 1) / 0.2",
    "n_stutters / greatest(n_words, 1) / 0.2",
    "n_dup_lines / greatest(n_lines, 1) / 0.4",
    "n_symbols / greatest(n_words, 1) / 0.2",
    "n_exclamations / greatest(n_words, 1) / 0.2",
    "n_capitals / greatest(word_chars, 1) / 0.3",
)
#: Cutoffs on the worst relative figure, loosest first.
CUTOFFS = (5.0, 4.0, 3.0, 2.5, 2.0, 1.75, 1.5, 1.25, 1.0, 0.9, 0.8, 0.7, 0.6, 0.5)


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _window_hashes(words: Column) -> Column:
    """A hash for each run of ``WINDOW`` consecutive words, in order (none if there are fewer).

    Hashes of one, then two, then four neighbours are combined, so each word is read once.
    """
    def doubled(hashes: Column, step: int) -> Column:
        return _let(hashes, lambda h: F.zip_with(
            F.slice(h, 1, F.greatest(F.size(h) - step, F.lit(0))),
            F.slice(h, 1 + step, F.greatest(F.size(h) - step, F.lit(0))),
            lambda x, y: F.xxhash64(x, y)))

    return doubled(doubled(doubled(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)


def _covered(hashes: Column) -> Column:
    """How many words lie in a window whose hash occurs at least twice."""
    placed = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
    repeated = _let(placed, lambda s: F.sort_array(F.transform(F.filter(
        F.transform(s, lambda x, i: F.struct(
            x["at"].alias("at"),
            ((F.get(s, i - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, i + 1)["h"].eqNullSafe(x["h"])))
            .alias("twice"))), lambda x: x["twice"]), lambda x: x["at"])))
    # A window adds the words up to the next repeated window's start, at most its own length.
    return _let(repeated, lambda p: F.aggregate(
        F.transform(p, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(
            F.get(p, i + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda a, x: a + x))


def measures(docs: DataFrame, key: str = "doc_id", text: str = "text",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Rule figures of every whole text: key, the ``keep`` columns, and counts as bigint."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, SPACE), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    of_lines = _let(lines, lambda n: F.struct(
        F.size(n).alias("all"), F.size(F.array_distinct(n)).alias("distinct")))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
        F.size(F.filter(F.transform(w, lambda x, i: x == F.get(w, i - 1)), lambda x: x))
        .alias("stutters"),
        _let(_window_hashes(w), lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(0)).alias("repeated")))
    row = F.struct(of_words.alias("words"), of_lines.alias("lines"),
                   F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).alias("symbols"),
                   F.regexp_count(whole, F.lit(r"\p{Lu}")).alias("capitals"),
                   F.regexp_count(whole, F.lit("!")).alias("exclamations"))
    found = docs.select(F.col(key), *keep, row.alias("row"))
    return found.select(key, *keep, *[F.col(path).cast("long").alias(name) for name, path in {
        "n_words": "row.words.n", "word_chars": "row.words.chars", "n_symbols": "row.symbols",
        "n_lines": "row.lines.all", "n_repeat_words": "row.words.repeated",
        "n_stutters": "row.words.stutters", "n_capitals": "row.capitals",
        "n_exclamations": "row.exclamations"}.items()],
        (F.col("row.lines.all") - F.col("row.lines.distinct")).cast("long").alias("n_dup_lines"))


def binomial_upper_bound_holds(rejected: int, total: int, risk: float, delta: float) -> bool:
    """Whether the exact upper bound at error ``delta`` on the rejection rate is at most ``risk``.

    That is so if ``rejected`` or fewer of ``total`` have a probability of at most ``delta``
    under the rate ``risk``.
    """
    logs = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
            + k * math.log(risk) + (total - k) * math.log1p(-risk) for k in range(rejected + 1)]
    top = max(logs)
    return top + math.log(sum(math.exp(x - top) for x in logs)) <= math.log(delta)


def thresholds(figures: DataFrame, risk: float = 0.02, delta: float = 0.05) -> DataFrame:
    """(stratum, cutoff): the strictest proven cutoff on ``severity`` in each stratum.

    ``figures`` has a row (stratum, severity) for each good text of the holdout.  Cutoffs are
    tested from the loosest on and testing stops at the first that isn't proven, which needs no
    correction; ``delta`` is divided among the strata.  A count for each stratum and cutoff reaches
    the driver.
    """
    beyond = sum((F.col("severity") > c).cast("int") for c in CUTOFFS)
    counts = figures.groupBy("stratum", beyond.alias("beyond")).count()
    strata: dict[str, list[int]] = {}
    for r in counts.collect():
        strata.setdefault(r["stratum"], [0] * (len(CUTOFFS) + 1))[r["beyond"]] = r["count"]
    proven = []
    for name, sizes in strata.items():
        best = None
        for at, cutoff in enumerate(CUTOFFS):
            # Whoever exceeds this cutoff exceeds all stricter ones too.
            rejected = sum(sizes[len(CUTOFFS) - at:])
            if not binomial_upper_bound_holds(rejected, sum(sizes), risk, delta / len(strata)):
                break
            best = cutoff
        if best is not None:
            proven.append((name, best))
    return figures.sparkSession.createDataFrame(proven, "stratum string, cutoff double")


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality", stratum: str = "lang", risk: float = 0.02,
          delta: float = 0.05) -> DataFrame:
    """Rule figures with ``base_failed`` and ``kept`` for every row of ``docs``.

    ``kept`` is false if the base rules fail (under 20 words, or over 30 % of the words in
    repeated windows) or if its worst relative figure exceeds its stratum's proven cutoff.  Labels are rows of
    ``labels`` with 1 for good and 0 for bad texts; base failures don't enter the holdout, since
    they are rejected whatever the cutoffs say.
    """
    spark = docs.sparkSession
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = docs.select(F.col(key), F.col(text), F.coalesce(F.col(stratum), F.lit("")).alias("stratum"))
    figures = stored(spark, measures(rows, key, text, ("stratum",)).withColumn(
        "severity", F.greatest(*map(F.expr, RULES))).withColumn("base_failed", base), "figures")
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(
        (F.min(label) > 0).alias("good"))
    # The limits have at most one row for each stratum.
    limits = thresholds(figures.where(~F.col("base_failed")).join(known.where("good"), key), risk,
                        delta)
    judged = figures.join(F.broadcast(limits), "stratum", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("severity") <= F.col("cutoff"),
                                                   F.lit(True)))
    return judged.select(*[c for c in figures.columns if c != "stratum"], "kept")

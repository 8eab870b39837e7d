"""Mixing sources to target weights with built-in DataFrame operations only.

Weights run down a tree of domain, language and source; they follow from stated shares of the whole
mixture, and where none are stated from sizes.  A node that can't use its share, because
its texts would have to repeat more than ``max_epochs`` times, passes the rest to its siblings; only
what a whole branch can't use goes to the branch's siblings.  Each source then yields its tokens
as a prefix of seeded epochs: whole passes over its texts in ever new orders, the last one partly.

Defined results: NULL tree values form a group of their own; texts without tokens count one token;
rows that share a key, NULL included, stand or fall together; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.session import stored

LEVELS = ("domain", "lang", "source")
BUCKET_BITS = 12


def text_tokens(text: Column) -> Column:
    """Tokens of a text, estimated at four bytes each."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def text_domain(text: Column) -> Column:
    """Long reads, articles or notes, by size."""
    size = F.coalesce(F.octet_length(text), F.lit(0))
    return F.when(size >= 16_384, "long").when(size >= 1024, "article").otherwise("note")


def _filled(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight`` up to their ``capacity``.

    Children are ordered by how soon they are full.  The level at which the rest share evenly is
    that of the first child which isn't full at its own turn.
    """
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), *LEVELS[:len(parent) + 1])
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("budget") - before) / weights
    full = F.col("capacity") <= F.col("weight") * level
    return nodes.withColumn("level", level).withColumn("full", full).withColumn(
        "even", F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(
            order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).withColumn(
        "share", F.when(F.col("full"), F.col("capacity")).otherwise(
            F.col("weight") * F.greatest(F.lit(0.0), F.col("even"))))


def scaled_to_targets(parts: np.ndarray, within: np.ndarray, wanted: np.ndarray,
                      rounds: int = 1000) -> np.ndarray:
    """``parts`` scaled until those ``within`` each target (a row of flags) sum to what is wanted.

    Targets are met in turn until none moves any more.  One that covers nothing or everything can't
    be met and is passed over; contradictory ones end in a compromise.
    """
    parts = parts / parts.sum()
    for _ in range(rounds):
        before = parts
        for inside, share in zip(within, wanted):
            now = parts[inside].sum()
            if 0 < now and parts[~inside].sum() > 0:
                parts = np.where(inside, parts * share / now, parts * (1 - share) / (1 - now))
        if np.abs(parts - before).max() < 1e-12:
            break
    return parts


def _aimed(leaves: DataFrame, targets: DataFrame) -> DataFrame:
    """``leaves`` with ``part`` scaled to the targets; leaves with no part left are dropped.

    Leaves under the same targets are scaled alike, so only their sums reach the driver.
    """
    spark, stated = leaves.sparkSession, targets.select(*LEVELS, "weight").collect()
    if any(r["weight"] is None or not 0 <= r["weight"] <= 1 for r in stated):
        raise ValueError("target weights are shares between 0 and 1")
    if not stated:
        return leaves
    numbered = spark.createDataFrame([(i, *r[:3]) for i, r in enumerate(stated)],
                                     "nth int, t_domain string, t_lang string, t_source string")
    meets = F.lit(True)
    for level in LEVELS:
        meets = meets & (F.col(f"t_{level}").isNull() | (F.col(f"t_{level}") == F.col(level)))
    under = stored(spark, leaves.join(F.broadcast(numbered), meets, "left").groupBy(
        *leaves.columns).agg(F.sort_array(F.collect_list("nth")).alias("under")), "targets")
    groups = under.groupBy("under").agg(F.sum("part").alias("part")).collect()
    within = np.array([[i in r["under"] for r in groups] for i in range(len(stated))])
    parts = np.array([r["part"] for r in groups], dtype=float)
    if not len(parts):
        return leaves
    scaled = scaled_to_targets(parts, within, np.array([float(r["weight"]) for r in stated]))
    factors = spark.createDataFrame(
        [(r["under"], float(new / old * parts.sum())) for r, new, old in zip(groups, scaled, parts)],
        "under array<int>, factor double")
    return under.join(F.broadcast(factors), "under").withColumn(
        "part", F.col("part") * F.col("factor")).where("part > 0").select(leaves.columns)


def budgets(leaves: DataFrame, budget: float | None, smoothing: float, max_epochs: int,
            targets: DataFrame | None = None) -> DataFrame:
    """(domain, lang, source, tokens, share) for leaf totals (domain, lang, source, tokens).

    A node weighs its tokens to the power ``smoothing`` among its siblings.  ``targets`` (domain,
    lang, source, weight) states shares of the whole mixture; NULL stands for any value, and what
    isn't stated keeps its proportions.  Without ``budget``, the total is the smallest that covers
    every text at least once.
    """
    totals = leaves.withColumn("capacity", F.col("tokens") * float(max_epochs))
    for depth in (1, 2, 3):
        node = Window.partitionBy(*LEVELS[:depth])
        siblings = Window.partitionBy(*(LEVELS[:depth - 1] or [F.lit(0)]))
        totals = totals.withColumn(
            f"w{depth}", F.pow(F.sum("tokens").over(node), F.lit(smoothing))).withColumn(
            "once", F.when(F.row_number().over(node.orderBy(*LEVELS)) == 1, F.col(f"w{depth}"))
        ).withColumn(f"f{depth}", F.col(f"w{depth}") / F.sum("once").over(siblings))
    totals = totals.withColumn("part", F.col("f1") * F.col("f2") * F.col("f3"))
    if targets is not None:
        totals = _aimed(totals.drop("once"), targets)
        for depth in (1, 2, 3):
            totals = totals.withColumn(f"w{depth}", F.sum("part").over(
                Window.partitionBy(*LEVELS[:depth])))
    if budget is None:
        whole = F.max(F.col("tokens") / F.col("part")).over(Window.partitionBy(F.lit(0)))
    else:
        whole = F.lit(float(budget))
    totals = totals.withColumn("budget", whole)
    for depth in (1, 2, 3):
        path = list(LEVELS[:depth])
        nodes = totals.groupBy(*path).agg(
            F.sum("capacity").alias("capacity"), F.first(f"w{depth}").alias("weight"),
            F.first("budget").alias("budget"))
        share = _filled(nodes, path[:-1]).select(*path, "share")
        totals = totals.drop("budget").join(share, path).withColumnRenamed("share", "budget")
    return totals.select(*LEVELS, "tokens", F.col("budget").alias("share"))


def mix(docs: DataFrame, budget: float | None = None, smoothing: float = 0.7, max_epochs: int = 4,
        seed: int = 1, key: str = "doc_id", text: str = "text", lang: str = "lang",
        source: str = "source", targets: DataFrame | None = None) -> DataFrame:
    """The chosen rows of ``docs`` with the epoch that yields them in a last column ``epoch``.

    ``targets`` are wanted shares of the mixture, as in ``budgets``; a missing language or source is
    named by an empty string there, and what has a share of 0 is left out.

    Texts of a source are ordered by a seeded hash.  Token sums over the hash's leading bits find
    where the last epoch ends, so that only texts sharing those bits with the end are sorted.  The
    text across the end is taken if at least half of it lies before.
    """
    spark = docs.sparkSession
    tree = {"domain": text_domain(F.col(text)), "lang": F.coalesce(lang, F.lit("")),
            "source": F.coalesce(source, F.lit(""))}
    slim = stored(spark, docs.select(F.col(key).alias("key"), text_tokens(F.col(text)).alias("tokens"),
                                     *[c.alias(n) for n, c in tree.items()]), "mixing-sizes")
    leaves = slim.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    shares = stored(spark, budgets(leaves, budget, smoothing, max_epochs, targets).select(
        *LEVELS, F.floor(F.least(F.lit(float(max_epochs)), F.col("share") / F.col("tokens"))
                         + 1e-9).cast("int").alias("epochs"), "tokens", "share").select(
        *LEVELS, "epochs", (F.col("share") - F.col("epochs") * F.col("tokens")).alias("rest")),
        "shares")

    def place(k: Column) -> Column:
        return F.xxhash64(F.lit(seed), F.col("epochs"), k)

    def bucket(k: Column) -> Column:
        return F.shiftrightunsigned(place(k), 64 - BUCKET_BITS)

    path = list(LEVELS)
    drawn = slim.join(shares, path).withColumn("bucket", bucket(F.col("key")))
    so_far = Window.partitionBy(*path).orderBy("bucket")
    sums = drawn.groupBy(*path, "rest", "epochs", "bucket").agg(F.sum("tokens").alias("sum"))
    ends = stored(spark, sums.withColumn("until", F.sum("sum").over(so_far)).groupBy(
        *path, "rest", "epochs").agg(F.struct(
            F.min(F.when(F.col("until") > F.col("rest"), F.col("bucket"))).alias("bucket"),
            F.coalesce(F.max(F.when(F.col("until") <= F.col("rest"), F.col("until"))),
                       F.lit(0)).alias("before")).alias("end")), "epoch-ends")
    last = slim.join(ends, path).where(bucket(F.col("key")) == F.col("end.bucket"))
    running = F.sum("tokens").over(Window.partitionBy(*path).orderBy(place(F.col("key")), "key"))
    extra = stored(spark, last.withColumn("until", F.col("end.before") + running).where(
        F.col("until") - F.col("tokens") / 2 <= F.col("rest")).select("key").distinct(),
        "last-texts")

    names = {n: f"_mix_{n}" for n in path}
    rows = docs.withColumns({names[n]: c for n, c in tree.items()})
    ends = ends.select(*[F.col(n).alias(names[n]) for n in path], F.col("epochs"),
                       F.col("end.bucket").alias("_mix_end")).withColumnRenamed("epochs", "_mix_epochs")
    extra = extra.select(F.col("key").alias("_mix_key"), F.lit(True).alias("_mix_last"))
    spot = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_mix_epochs"), F.col(key)),
                                64 - BUCKET_BITS)
    partly = F.coalesce(spot < F.col("_mix_end"), F.lit(True)) | F.col("_mix_last").isNotNull()
    chosen = rows.join(ends, list(names.values())).join(
        extra, F.col(key).eqNullSafe(F.col("_mix_key")), "left").withColumn(
        "_mix_copies", F.col("_mix_epochs") + partly.cast("int")).where("_mix_copies > 0")
    return chosen.select(*docs.columns, F.explode(
        F.sequence(F.lit(0), F.col("_mix_copies") - 1)).alias("epoch"))

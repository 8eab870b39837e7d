"""Attack keys, flow labelling and label reports.

A flow is an attack when its directed 5-tuple is a key of the attack list.  Times, the list's
own label column and the reverse direction are ignored, so one key can mark many flows and a
key listed many times marks once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.schemas import KEY_COLUMNS

# Names the headed attack list uses for the 5-tuple, in flow-table order.
TRUTH_RENAMES = {"src_ip": "ip_src", "src_port": "port_src", "dst_ip": "ip_dst",
                 "dst_port": "port_dst"}


def ground_truth_scan(attacks: DataFrame) -> DataFrame:
    """The headed attack list under the flow table's column names and types, every row kept."""
    return attacks.select(
        F.col("first_timestamp_ms").cast("double"), F.col("last_timestamp_ms").cast("double"),
        F.col("src_ip").cast("string").alias("ip_src"),
        F.col("src_port").cast("int").alias("port_src"),
        F.col("dst_ip").cast("string").alias("ip_dst"),
        F.col("dst_port").cast("int").alias("port_dst"),
        F.col("protocol").cast("int"), F.col("label").cast("int"))


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def truth_keys(truth: DataFrame) -> DataFrame:
    """Distinct directed 5-tuples (flow-table names) of a normalised attack list.

    Rows with any key column NULL can match no flow and are left out.
    """
    return truth.where(_all_present(KEY_COLUMNS)).select(*KEY_COLUMNS).distinct()


def with_labels(flows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``label`` (1 attack, 0 normal) by an existence join on the directed 5-tuple.

    ``keys`` must be distinct (``truth_keys``), so the left join keeps the row count.  A NULL
    in any key column never matches.  No broadcast is forced: adaptive execution broadcasts
    the key table at run time when its measured size allows.
    """
    marked = keys.select(*KEY_COLUMNS, F.lit(1).alias("label"))
    return (flows.join(marked, KEY_COLUMNS, "left")
            .withColumn("label", F.coalesce(F.col("label"), F.lit(0)).cast("int"))
            .select(*flows.columns, "label"))


def label_balance(labelled: DataFrame) -> DataFrame:
    """Two rows, Normal (0) and Attack (1), with counts and percentages, even at 0."""
    totals = labelled.agg(F.count_if(F.col("label") == 0).alias("n0"),
                          F.count_if(F.col("label") == 1).alias("n1"),
                          F.count(F.lit(1)).alias("n"))
    rows = totals.select(
        F.col("n"),
        F.expr("stack(2, 0, 'Normal', n0, 1, 'Attack', n1) as (label, label_name, flows)"))
    return rows.select(
        F.col("label").cast("int"), "label_name", F.col("flows").cast("bigint"),
        F.coalesce(F.try_divide(F.col("flows") * 100.0, F.col("n")), F.lit(0.0))
        .alias("percent"))


def truth_match_report(flows: DataFrame, keys: DataFrame) -> DataFrame:
    """Per attack key: flows matching it directly, and flows matching it only reversed.

    Flows are first counted per directed tuple (partial aggregation), so each key joins to at
    most one count row per direction.
    """
    direct = (flows.where(_all_present(KEY_COLUMNS)).groupBy(*KEY_COLUMNS)
              .agg(F.count(F.lit(1)).alias("matched")))
    reverse = direct.select(
        F.col("ip_dst").alias("ip_src"), F.col("port_dst").alias("port_src"),
        F.col("ip_src").alias("ip_dst"), F.col("port_src").alias("port_dst"),
        "protocol", F.col("matched").alias("reverse_matched"))
    return (keys.join(direct, KEY_COLUMNS, "left").join(reverse, KEY_COLUMNS, "left")
            .select(*KEY_COLUMNS,
                    F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
                    F.coalesce("reverse_matched", F.lit(0)).cast("bigint")
                    .alias("reverse_matched")))

"""Jobs over exported flow records and the headed attack list: host degrees, labels and
reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import global_position, safe_ratio
from flowlens.operators import hosts, incidents, labels
from flowlens.operators.features import feature_null_report as null_report, feature_vector, \
    standard_scale
from flowlens.schemas import FEATURE_COLUMNS, FLOW_COLUMNS, METER_FEATURE_COLUMNS, TIME_COLUMNS
from flowlens.session import stored
from flowlens.sources.tables import read_table

log = logging.getLogger(__name__)


def _flows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flow_records")


def _keys(spark: SparkSession, folder: str) -> DataFrame:
    return labels.truth_keys(labels.ground_truth_scan(read_table(spark, folder, "attack_records")))


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return labels.with_labels(_flows(spark, folder), _keys(spark, folder))


def fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct destinations per source address over all exported flows."""
    return hosts.fan_out(_flows(spark, folder))


def fan_in(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sources per destination address over all exported flows."""
    return hosts.fan_in(_flows(spark, folder))


def attach_fan_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each flow's source fan-out and destination fan-in (0 for a NULL address)."""
    return hosts.with_fan(_flows(spark, folder)).select("flow_id", "fan_out_src", "fan_in_dst")


def fan_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest fan values carried by flows."""
    return hosts.fan_ranges(hosts.with_fan(_flows(spark, folder)))


def host_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Per address: distinct peers and flow counts in each direction."""
    return hosts.host_degrees(_flows(spark, folder))


def approx_host_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based fan-out and fan-in estimates per address."""
    return hosts.approx_host_degrees(_flows(spark, folder))


def top_fan_out_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sources with the most distinct destinations."""
    return hosts.top_fan_out_sources(_flows(spark, folder))


def windowed_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct destinations per source in five-minute windows of flow start."""
    return hosts.windowed_fan_out(_flows(spark, folder))


def ground_truth_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The headed attack list under flow-table names, every row kept."""
    return labels.ground_truth_scan(read_table(spark, folder, "attack_records"))


def truth_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directed attack 5-tuples."""
    return _keys(spark, folder)


def label_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Each flow's attack label."""
    return _labelled(spark, folder).select("flow_id", "label")


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Normal and attack counts with percentages."""
    return labels.label_balance(_labelled(spark, folder))


def attack_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of attack flows per source address."""
    return incidents.attack_incidents(_labelled(spark, folder).where("label = 1"))


def label_time_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Attack flows whose time agrees with their attack's listed times, and by how much not."""
    return incidents.label_time_audit(_flows(spark, folder), ground_truth_scan(spark, folder))


def vectorised_export(flows: DataFrame) -> DataFrame:
    """``flow_id, position, features`` of an export, by whichever known columns it has.

    ``position`` follows the first time column present, missing times last; without any, a
    warning is logged and it is NULL.  The features used are logged in slot order.
    """
    enriched = hosts.with_fan(flows)
    used = [c for c in FEATURE_COLUMNS + METER_FEATURE_COLUMNS if c in enriched.columns]
    log.info("features used: %s", ", ".join(used))
    time = next((c for c in TIME_COLUMNS if c in flows.columns), None)
    vectors = stored(flows.sparkSession, enriched.select(
        "flow_id", F.col(time or "flow_id").alias("_time"), feature_vector(used).alias("features")),
        "vectors")
    scaled = standard_scale(vectors)
    if time is None:
        log.warning("none of the time columns %s is present; flows stay unsorted", TIME_COLUMNS)
        return scaled.select("flow_id", F.lit(None).cast("bigint").alias("position"), "features")
    return global_position(scaled, [F.asc_nulls_last("_time"), F.asc("flow_id")]).select(
        "flow_id", "position", "features")


def truth_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per attack key: flows matched directly and flows matched only in reverse."""
    return labels.truth_match_report(_flows(spark, folder), _keys(spark, folder))


def attack_summary_by_application(spark: SparkSession, folder: str) -> DataFrame:
    """Per application name: flows, attacks, attack share, attacking sources and their
    fan-out.

    Rows are first reduced per (application, source), which is combined map-side, so a hot
    application never sends its raw rows to one task.
    """
    flows = _flows(spark, folder)
    enriched = labels.with_labels(hosts.with_fan(flows), _keys(spark, folder))
    attack = F.col("label") == 1
    per_source = enriched.groupBy("application_name", "ip_src").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(attack).alias("a"),
        F.sum("fan_out_src").alias("fan_sum"),
        F.max(F.when(attack, F.col("fan_out_src"))).alias("attack_fan"))
    return per_source.groupBy("application_name").agg(
        F.sum("n").cast("bigint").alias("flows"), F.sum("a").cast("bigint").alias("attacks"),
        F.count_if((F.col("a") > 0) & F.col("ip_src").isNotNull()).alias("attack_sources"),
        F.max("attack_fan").cast("bigint").alias("max_attack_fan_out"),
        (F.sum("fan_sum") / F.sum("n")).alias("avg_fan_out")
    ).select("application_name", "flows", "attacks",
             (safe_ratio(F.col("attacks"), F.col("flows")) * 100.0).alias("attack_pct"),
             "attack_sources", "max_attack_fan_out", "avg_fan_out")


def capture_attack_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per exported flow file: flows, attacks and attack share."""
    return _labelled(spark, folder).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(F.col("label") == 1).alias("attacks")
    ).withColumn("attack_pct", safe_ratio(F.col("attacks"), F.col("flows")) * 100.0)


def application_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per application name as exported: flows, packets, bytes, sources and flow share."""
    flows = _flows(spark, folder)
    per_source = flows.groupBy("application_name", "ip_src").agg(
        F.count(F.lit(1)).alias("n"), F.sum("packets").alias("p"), F.sum("bytes").alias("b"))
    per_app = per_source.groupBy("application_name").agg(
        F.sum("n").cast("bigint").alias("flows"), F.sum("p").cast("bigint").alias("packets"),
        F.sum("b").cast("bigint").alias("bytes"), F.count("ip_src").alias("sources"))
    total = flows.count()
    return per_app.select("application_name", "flows", "packets", "bytes", "sources",
                          safe_ratio(F.col("flows"), F.lit(total)).alias("flow_share"))


def feature_null_report(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and NaN counts of the 25 flow columns."""
    return null_report(_flows(spark, folder), FLOW_COLUMNS)


def duplicate_flow_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of flows equal in every column but the row id (NULL = NULL, NaN = NaN).

    Grouping treats NULLs as equal and Spark normalises NaN in grouping keys, so one
    aggregation finds the groups.
    """
    flows = _flows(spark, folder)
    return (flows.groupBy("source_file", *FLOW_COLUMNS)
            .agg(F.min("flow_id").alias("first_flow_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select("first_flow_id", "copies"))


def flow_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flows that break the meter's arithmetic, one row per failed check."""
    flows = _flows(spark, folder)

    def fails(cond):
        return F.coalesce(cond, F.lit(False))

    def bad_num(c):
        return F.col(c).isNull() | F.isnan(F.col(c))

    checks = {
        "packets": fails(F.col("packets") != F.col("packets_src2dst") + F.col("packets_dst2src")),
        "bytes": fails(F.col("bytes") != F.col("bytes_src2dst") + F.col("bytes_dst2src")),
        "bytes_rev": fails(F.col("bytes_rev") != F.col("bytes_dst2src")),
        "time_order": F.when(bad_num("first_timestamp") | bad_num("last_timestamp"), False)
        .otherwise(fails(F.col("last_timestamp") < F.col("first_timestamp"))),
        "duration": F.when(bad_num("first_timestamp") | bad_num("last_timestamp")
                           | bad_num("duration"), False)
        .otherwise(fails(F.abs(F.col("duration") - (F.col("last_timestamp")
                                                    - F.col("first_timestamp"))) > 0.0015)),
    }
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
                      lambda x: x.isNotNull())
    return flows.select("flow_id", F.explode(failed).alias("check"))


def preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` exported flows by row id (a per-partition top-n, then a merge)."""
    return _flows(spark, folder).orderBy("flow_id").limit(n)


def sort_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every flow's 1-based position by first timestamp (NULLs last), ties by row id.

    Positions come from a range-partitioned sort plus per-partition offsets, so no single
    task ranks the whole table.
    """
    flows = _flows(spark, folder).select("flow_id", "first_timestamp")
    ranked = global_position(flows, [F.asc_nulls_last("first_timestamp"), F.asc("flow_id")])
    return ranked.select("flow_id", "position")


# Reference SQL (DuckDB dialect) over the input tables registered as views; tests compare the
# jobs above with these statements.
FAN_OUT_SQL = """
SELECT ip_src, count(DISTINCT ip_dst) AS fan_out
FROM flow_records WHERE ip_src IS NOT NULL GROUP BY ip_src
"""

FAN_IN_SQL = """
SELECT ip_dst, count(DISTINCT ip_src) AS fan_in
FROM flow_records WHERE ip_dst IS NOT NULL GROUP BY ip_dst
"""

FLOWS_WITH_FAN_SQL = """
SELECT f.*, coalesce(o.fan_out, 0) AS fan_out_src, coalesce(i.fan_in, 0) AS fan_in_dst
FROM flow_records f
LEFT JOIN (""" + FAN_OUT_SQL + """) o ON f.ip_src = o.ip_src
LEFT JOIN (""" + FAN_IN_SQL + """) i ON f.ip_dst = i.ip_dst
"""

ATTACH_FAN_FEATURES_SQL = "SELECT flow_id, fan_out_src, fan_in_dst FROM (" + FLOWS_WITH_FAN_SQL + ")"

FAN_RANGES_SQL = """
SELECT min(fan_out_src) AS min_fan_out_src, max(fan_out_src) AS max_fan_out_src,
       min(fan_in_dst) AS min_fan_in_dst, max(fan_in_dst) AS max_fan_in_dst
FROM (""" + FLOWS_WITH_FAN_SQL + ")"

TRUTH_KEYS_SQL = """
SELECT DISTINCT src_ip AS ip_src, src_port AS port_src, dst_ip AS ip_dst, dst_port AS port_dst,
       protocol
FROM attack_records
WHERE src_ip IS NOT NULL AND src_port IS NOT NULL AND dst_ip IS NOT NULL
  AND dst_port IS NOT NULL AND protocol IS NOT NULL
"""

LABELLED_FLOWS_SQL = """
SELECT f.*, CASE WHEN k.ip_src IS NULL THEN 0 ELSE 1 END AS label
FROM flow_records f LEFT JOIN (""" + TRUTH_KEYS_SQL + """) k
  ON f.ip_src = k.ip_src AND f.port_src = k.port_src AND f.ip_dst = k.ip_dst
 AND f.port_dst = k.port_dst AND f.protocol = k.protocol
"""

LABEL_FLOWS_SQL = "SELECT flow_id, label FROM (" + LABELLED_FLOWS_SQL + ")"

LABEL_BALANCE_SQL = """
WITH l AS (""" + LABELLED_FLOWS_SQL + """), c AS (SELECT 0 AS label, 'Normal' AS label_name
  UNION ALL SELECT 1, 'Attack')
SELECT c.label, c.label_name, (SELECT count(*) FROM l WHERE l.label = c.label) AS flows,
  coalesce(100.0 * (SELECT count(*) FROM l WHERE l.label = c.label)
           / nullif((SELECT count(*) FROM l), 0), 0) AS percent
FROM c
"""

GROUND_TRUTH_SCAN_SQL = """
SELECT first_timestamp_ms, last_timestamp_ms, src_ip AS ip_src, src_port AS port_src,
       dst_ip AS ip_dst, dst_port AS port_dst, protocol, label
FROM attack_records
"""

HOST_DEGREES_SQL = """
WITH a AS (SELECT ip_src AS address FROM flow_records WHERE ip_src IS NOT NULL
           UNION SELECT ip_dst FROM flow_records WHERE ip_dst IS NOT NULL)
SELECT a.address,
  (SELECT count(DISTINCT ip_dst) FROM flow_records WHERE ip_src = a.address) AS fan_out,
  (SELECT count(DISTINCT ip_src) FROM flow_records WHERE ip_dst = a.address) AS fan_in,
  (SELECT count(*) FROM flow_records WHERE ip_src = a.address) AS flows_out,
  (SELECT count(*) FROM flow_records WHERE ip_dst = a.address) AS flows_in
FROM a
"""

TOP_FAN_OUT_SOURCES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fan_out DESC, ip_src ASC) AS INTEGER) AS rank,
       ip_src, fan_out
FROM (""" + FAN_OUT_SQL + """) ORDER BY fan_out DESC, ip_src ASC LIMIT 10
"""

WINDOWED_FAN_OUT_SQL = """
SELECT to_timestamp(CAST(floor(first_timestamp / 300) * 300 AS BIGINT)) AS window_start,
       ip_src, count(DISTINCT ip_dst) AS fan_out, count(*) AS flows
FROM flow_records WHERE ip_src IS NOT NULL GROUP BY 1, 2
"""

TRUTH_MATCH_REPORT_SQL = """
WITH k AS (""" + TRUTH_KEYS_SQL + """)
SELECT k.*,
  (SELECT count(*) FROM flow_records f WHERE f.ip_src = k.ip_src AND f.port_src = k.port_src
     AND f.ip_dst = k.ip_dst AND f.port_dst = k.port_dst AND f.protocol = k.protocol)
     AS matched,
  (SELECT count(*) FROM flow_records f WHERE f.ip_dst = k.ip_src AND f.port_dst = k.port_src
     AND f.ip_src = k.ip_dst AND f.port_src = k.port_dst AND f.protocol = k.protocol)
     AS reverse_matched
FROM k
"""

ATTACK_SUMMARY_BY_APPLICATION_SQL = """
WITH f AS (SELECT w.*, l.label FROM (""" + FLOWS_WITH_FAN_SQL + """) w
           JOIN (""" + LABEL_FLOWS_SQL + """) l USING (flow_id))
SELECT application_name, count(*) AS flows, count(*) FILTER (WHERE label = 1) AS attacks,
  100.0 * count(*) FILTER (WHERE label = 1) / count(*) AS attack_pct,
  count(DISTINCT ip_src) FILTER (WHERE label = 1) AS attack_sources,
  max(fan_out_src) FILTER (WHERE label = 1) AS max_attack_fan_out,
  avg(fan_out_src) AS avg_fan_out
FROM f GROUP BY application_name
"""

CAPTURE_ATTACK_RATES_SQL = """
SELECT source_file, count(*) AS flows, count(*) FILTER (WHERE label = 1) AS attacks,
  100.0 * count(*) FILTER (WHERE label = 1) / count(*) AS attack_pct
FROM (""" + LABELLED_FLOWS_SQL + """) GROUP BY source_file
"""

APPLICATION_TRAFFIC_SUMMARY_SQL = """
SELECT application_name, count(*) AS flows, CAST(sum(packets) AS BIGINT) AS packets,
  CAST(sum(bytes) AS BIGINT) AS bytes, count(DISTINCT ip_src) AS sources,
  count(*) / (SELECT count(*) FROM flow_records) AS flow_share
FROM flow_records GROUP BY application_name
"""

DUPLICATE_FLOW_REPORT_SQL = """
SELECT min(flow_id) AS first_flow_id, count(*) AS copies FROM flow_records
GROUP BY source_file, first_timestamp, last_timestamp, ip_src, ip_dst, port_src, port_dst,
  protocol, application_name, duration, packets, bytes, bytes_rev, packets_src2dst,
  packets_dst2src, bytes_src2dst, bytes_dst2src, mean_ps, stddev_ps, mean_piat_ms,
  stddev_piat_ms, syn_packets, ack_packets, fin_packets, rst_packets, psh_packets
HAVING count(*) >= 2
"""

PREVIEW_SQL = "SELECT * FROM flow_records ORDER BY flow_id LIMIT 5"

SORT_BY_TIME_SQL = """
SELECT flow_id, row_number() OVER (ORDER BY first_timestamp ASC NULLS LAST, flow_id) AS position
FROM flow_records
"""

FLOW_CONSISTENCY_CHECK_SQL = """
SELECT flow_id, 'packets' AS "check" FROM flow_records
  WHERE packets <> packets_src2dst + packets_dst2src
UNION ALL SELECT flow_id, 'bytes' FROM flow_records WHERE bytes <> bytes_src2dst + bytes_dst2src
UNION ALL SELECT flow_id, 'bytes_rev' FROM flow_records WHERE bytes_rev <> bytes_dst2src
UNION ALL SELECT flow_id, 'time_order' FROM flow_records
  WHERE NOT isnan(first_timestamp) AND NOT isnan(last_timestamp)
    AND last_timestamp < first_timestamp
UNION ALL SELECT flow_id, 'duration' FROM flow_records
  WHERE NOT isnan(first_timestamp) AND NOT isnan(last_timestamp) AND NOT isnan(duration)
    AND abs(duration - (last_timestamp - first_timestamp)) > 0.0015
"""

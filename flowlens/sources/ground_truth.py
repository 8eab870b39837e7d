"""Attack lists: headed CSV tables and positional tab- or space-separated text files.

Both are normalised to the flow table's names (``ip_src, port_src, ip_dst, port_dst,
protocol``) so that labelling reads one set of names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import parse_double_text, parse_integer_text
from flowlens.operators.labels import ground_truth_scan
from flowlens.schemas import KEY_COLUMNS
from flowlens.session import stored
from flowlens.sources.flow_csv import folder_lines, split_csv_line
from pyspark.sql import types as T

# What a headed attack list must name to be read as one.
HEADED_KEYS = ["src_ip", "src_port", "dst_ip", "dst_port", "protocol"]

# Field order of a positional attack line; later fields (label, category) are ignored.
POSITIONAL_FIELDS = ["first_timestamp", "last_timestamp", "ip_src", "ip_dst", "port_src",
                     "port_dst", "protocol"]


def ground_truth_scan_delimited(lines: DataFrame) -> DataFrame:
    """Parse ``source_file, line_no, text`` positional lines into the seven key fields.

    Per file, the separator is a tab when its first line holds a tab, else a run of spaces.
    Lines are trimmed and empty ones skipped; the first of the others is dropped unless its first field,
    without '.' and '-', is all digits (a header); lines under seven fields are dropped.
    """
    trimmed = lines.select("source_file", "line_no", F.regexp_replace(
        "text", r"^\s+|\s+$", "").alias("_line")).where(F.col("_line") != "")
    firsts = trimmed.groupBy("source_file").agg(
        F.min("line_no").alias("_first_no"),
        F.min_by("_line", "line_no").contains("\t").alias("_tabbed"))
    joined = trimmed.join(firsts, "source_file")
    fields = F.when(F.col("_tabbed"), F.split("_line", "\t", -1)) \
        .otherwise(F.split("_line", " +", -1))
    with_fields = joined.withColumn("_f", fields)
    looks_numeric = F.translate(F.col("_f")[0], ".-", "").rlike("^[0-9]+$")
    kept = with_fields.where(((F.col("line_no") != F.col("_first_no")) | looks_numeric)
                             & (F.size("_f") >= 7))
    f = [F.col("_f")[i] for i in range(7)]
    return kept.select(
        "source_file", "line_no",
        parse_double_text(f[0]).alias("first_timestamp"),
        parse_double_text(f[1]).alias("last_timestamp"),
        f[2].alias("ip_src"), f[3].alias("ip_dst"),
        parse_integer_text(f[4], T.IntegerType()).alias("port_src"),
        parse_integer_text(f[5], T.IntegerType()).alias("port_dst"),
        parse_integer_text(f[6], T.IntegerType()).alias("protocol"))


def read_attack_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All attack lists below ``folder``, whatever their layout: (rows, layout of each file).

    A file whose first line with text names the five key columns is a comma-separated table, bound
    by name with every row kept; any other is positional.  Blank lines never matter.
    """
    lines = stored(spark, folder_lines(spark, folder).where(F.trim(F.regexp_replace(
        "text", r"\s", "")) != ""), "attack-lines")
    first = lines.groupBy("source_file").agg(
        F.min("line_no").alias("_first"), split_csv_line(F.min_by("text", "line_no")).alias("_names"))
    headed = F.size(F.array_intersect("_names", F.array(*map(F.lit, HEADED_KEYS)))) == len(HEADED_KEYS)
    layouts = first.select("source_file", "_first", "_names",
                           F.when(headed, "headed").otherwise("positional").alias("layout"))
    known = lines.join(layouts, "source_file")
    table = known.where((F.col("layout") == "headed") & (F.col("line_no") > F.col("_first"))).withColumn(
        "_fields", split_csv_line(F.col("text")))

    def field(name: str):
        at = F.array_position("_names", F.lit(name)).cast("int")
        return F.when(at > 0, F.try_element_at("_fields", F.greatest(at, F.lit(1))))

    names = ["first_timestamp_ms", "last_timestamp_ms", "src_ip", "dst_ip", "src_port", "dst_port",
             "protocol"]
    raw = table.select("source_file", *[field(n).alias(c) for n, c in zip(names, POSITIONAL_FIELDS)])
    rows = raw.select(
        "source_file", *[parse_double_text(F.col(c)).alias(c) for c in POSITIONAL_FIELDS[:2]],
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in POSITIONAL_FIELDS[2:4]],
        *[parse_integer_text(F.col(c), T.IntegerType()).alias(c) for c in POSITIONAL_FIELDS[4:]])
    others = ground_truth_scan_delimited(known.where("layout = 'positional'").select(
        "source_file", "line_no", "text"))
    return rows.unionByName(others.drop("line_no")), layouts.select("source_file", "layout")


def _usable() -> F.Column:
    cond = F.lit(True)
    for c in KEY_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def attack_rows(headed: DataFrame, positional_lines: DataFrame) -> DataFrame:
    """All attack rows of both sources: key columns, ``source`` and ``source_file``."""
    a = ground_truth_scan(headed).select(*KEY_COLUMNS, F.lit("headed").alias("source"),
                                         F.lit(None).cast("string").alias("source_file"),
                                         F.lit(None).cast("bigint").alias("line_no"))
    b = ground_truth_scan_delimited(positional_lines).select(
        *KEY_COLUMNS, F.lit("positional").alias("source"), "source_file", "line_no")
    return a.unionByName(b)


def unusable_attack_rows(rows: DataFrame) -> DataFrame:
    """Rows that cannot be keys (a NULL key field), with source, file, line and reason."""
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in KEY_COLUMNS])
    return rows.where(~_usable()).withColumn("reason", F.concat(F.lit("missing "), missing))


def attack_key_table(rows: DataFrame) -> DataFrame:
    """One row per distinct directed key over usable rows of both sources.

    ``in_headed`` / ``in_positional`` tell where the key occurs; ``listed`` counts its rows.
    """
    return rows.where(_usable()).groupBy(*KEY_COLUMNS).agg(
        F.max(F.col("source") == "headed").alias("in_headed"),
        F.max(F.col("source") == "positional").alias("in_positional"),
        F.count(F.lit(1)).alias("listed"))

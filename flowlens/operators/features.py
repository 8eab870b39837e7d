"""Model features: selection, filling, packing and standardisation.

The eighteen feature slots are fixed (``schemas.FEATURE_COLUMNS``).  Scaling statistics are
one aggregate over all flows; the resulting 36 numbers are bounded by the slot count and are
folded into the projection as literals, so scaling stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import nan_to_zero
from flowlens.schemas import FEATURE_COLUMNS


def select_features(flows_with_fan: DataFrame, columns: list[str] | None = None,
                    id_cols: tuple[str, ...] = ("flow_id",)) -> DataFrame:
    """The id columns and the feature columns in slot order, values unchanged."""
    cols = [c for c in (columns or FEATURE_COLUMNS) if c in flows_with_fan.columns]
    return flows_with_fan.select(*id_cols, *cols)


def fill_missing(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every feature column as double with NULL and NaN replaced by 0."""
    cols = columns or FEATURE_COLUMNS
    return features.select(*[nan_to_zero(c).alias(c) if c in cols else F.col(c)
                             for c in features.columns])


def feature_vector(columns: list[str] | None = None):
    """Column expression packing filled feature columns into ``array<float>``."""
    return F.array(*[nan_to_zero(c).cast("float") for c in (columns or FEATURE_COLUMNS)])


def assemble_vectors(flows: DataFrame, columns: list[str] | None = None,
                     keep: tuple[str, ...] = ("flow_id",)) -> DataFrame:
    """``keep`` columns and ``features``: the filled slots rounded to single precision."""
    return flows.select(*keep, feature_vector(columns).alias("features"))


def fit_standard_scaler(vectors: DataFrame, width: int = len(FEATURE_COLUMNS),
                        features: str = "features") -> tuple[list[float], list[float]]:
    """Per-slot mean and population deviation over all rows (one aggregate, 2·width numbers).

    A zero deviation is returned as 1, so a constant slot scales to x - mean = 0.
    """
    x = [F.col(features)[i].cast("double") for i in range(width)]
    row = vectors.agg(*[F.avg(c) for c in x], *[F.stddev_pop(c) for c in x]).first()
    means = [float(v) if v is not None else 0.0 for v in row[:width]]
    sds = [float(v) if v not in (None, 0.0) else 1.0 for v in row[width:]]
    return means, sds


def apply_standard_scaler(vectors: DataFrame, means: list[float], sds: list[float],
                          features: str = "features") -> DataFrame:
    """Replace ``features`` by ``(x - mean) / sd`` per slot, rounded to single precision."""
    scaled = F.array(*[((F.col(features)[i].cast("double") - F.lit(m)) / F.lit(s)).cast("float")
                       for i, (m, s) in enumerate(zip(means, sds))])
    return vectors.withColumn(features, scaled)


def standard_scale(vectors: DataFrame, features: str = "features") -> DataFrame:
    """Fit on all rows and apply: every slot gets mean 0 and population deviation 1."""
    width = vectors.select(F.size(features)).first()
    n = width[0] if width is not None else len(FEATURE_COLUMNS)
    means, sds = fit_standard_scaler(vectors, n, features)
    return apply_standard_scaler(vectors, means, sds, features)


def feature_null_report(flows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: NULL count and NaN count (NaN only exists in float columns)."""
    float_types = {"double", "float"}
    types = dict(flows.dtypes)
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if types[c] in float_types:
            aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"{c}__nans"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__nans"))
    wide = flows.agg(*aggs)
    pieces = ", ".join(f"'{c}', `{c}__nulls`, `{c}__nans`" for c in columns)
    return wide.select(F.expr(f"stack({len(columns)}, {pieces}) as (column_name, nulls, nans)")) \
        .select("column_name", F.col("nulls").cast("bigint"), F.col("nans").cast("bigint"))

"""Whitening of embeddings: uncorrelated components of unit variance, fitted on all vectors.

Vectors are whole numbers, so that their sums are exact.  Equal vectors are grouped first; the
covariance is fitted on the distinct ones, each weighted by how often it occurs, and each is
whitened once, however common it is.  Rows find their result by a 128-bit name of their vector.

Defined results: NULL vectors, vectors with a NULL component and vectors of another than the most
common length take no part; rows with a NULL or repeated key are whitened like any others.  There
are as many components as have variance, so a table of equal vectors, like an empty one, gives no
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DecimalType, DoubleType, IntegerType, LongType, StructField,
                               StructType)

from flowlens.session import stored

#: A vector held by more than one row in so many counts as common; its rows are dealt over tasks.
COMMON_SHARE = 1000
SPREAD = 64


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                      F.lit(False))


def whole_numbers(vector: Column, scale: int, offset: int = 0) -> Column:
    """Each component as floor(scale x component) + offset, a bigint."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def scatter(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sum of weight x (1, v - centre) x (1, v - centre)', for rows (vector, weight).

    Every task multiplies its rows in blocks and gives one matrix, added up by row and column.
    """
    size = len(centre) + 1

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = np.ones((batch.num_rows, size))
                centred[:, 1:] = _matrix(batch.column(0)) - centre
                total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))],
                                         names=["i", "values"])

    cells = vectors.mapInArrow(multiply, "i int, values array<double>").select(
        "i", F.posexplode("values").alias("j", "value")).groupBy("i", "j").agg(F.sum("value").alias("value"))
    out = np.zeros((size, size))
    for cell in cells.collect():
        out[cell["i"], cell["j"]] = cell["value"]
    return out


def _covariance(products: np.ndarray) -> np.ndarray:
    mean = products[0, 1:] / products[0, 0]
    return products[1:, 1:] / products[0, 0] - np.outer(mean, mean)


def _whitener(count: int, sums: np.ndarray, project: np.ndarray):
    """Tasks' work on distinct vectors: (names, copies, whitened, deviation)."""
    mean = np.array([s / count for s in sums.tolist()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch.column(3))
            largest = max(abs(int(values.max())), abs(int(values.min())))
            # Python integers take over where 64 bits could overflow.
            room = values.shape[1] * (count * largest + int(np.abs(sums).max())) ** 2 < 1 << 63
            apart = values * count - sums if room else values.astype(object) * count - sums.astype(object)
            deviation = [int(d) for d in (apart * apart).sum(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(list((values - mean) @ project)),
                 pa.array(deviation, pa.decimal128(38, 0))],
                names=["name", "name2", "copies", "whitened", "deviation"])

    return run


def whiten(vectors: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding",
           repeats: bool = True) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for every row.

    ``vector`` holds arrays of bigint.  The fit weighs every distinct vector by its copies or, with
    ``repeats=False``, by one; ``n`` is the sum of these weights.  ``component`` counts from 1 by
    falling variance, ``explained`` is its share of the total variance, and ``deviation`` is the
    squared length of n x vector less the sum of all vectors.  ``identity_error`` tells how far the
    covariance of the results is from the identity, as measured on them.
    """
    spark = vectors.sparkSession
    result = StructType([
        StructField(key, vectors.schema[key].dataType), StructField("component", IntegerType()),
        StructField("n", LongType()), StructField("deviation", DecimalType(38, 0)),
        StructField("whitened", DoubleType()), StructField("explained", DoubleType()),
        StructField("identity_error", DoubleType())])
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("x")).where(
        F.coalesce(F.forall("x", lambda c: c.isNotNull()), F.lit(False)))
    # Two hashes of different seeds: a name of 128 bits.
    names = [F.xxhash64("x").alias("name"), F.xxhash64(F.lit(1), "x").alias("name2")]
    distinct = stored(spark, rows.groupBy("x").agg(F.count("*").alias("copies")).select(
        *names, "copies", "x"), "distinct-vectors")
    length = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("rows")).where(
        "size > 0").orderBy(F.desc("rows"), "size").first()
    if length is None:
        return spark.createDataFrame([], result)
    distinct = distinct.where(F.size("x") == length["size"])
    weight = F.col("copies") if repeats else F.lit(1).cast("long")
    count = distinct.agg(F.sum(weight)).first()[0]
    sums = np.zeros(length["size"], dtype=np.int64)
    for r in distinct.select(weight.alias("weight"), F.posexplode("x").alias("i", "value")).groupBy("i").agg(
            F.sum(F.col("weight") * F.col("value")).alias("total")).collect():
        sums[r["i"]] = r["total"]
    products = scatter(distinct.select("x", weight.alias("weight")), sums / count)
    values, directions = np.linalg.eigh(_covariance(products))
    values, directions = values[::-1], directions[:, ::-1]
    kept = int(min(components, (values > values.sum() * 1e-13).sum()))
    if not kept:
        return spark.createDataFrame([], result)
    project = directions[:, :kept] / np.sqrt(values[:kept])
    whitened = stored(spark, distinct.mapInArrow(
        _whitener(count, sums, project), "name long, name2 long, copies long, whitened array<double>, "
        "deviation decimal(38,0)"), "whitened-vectors")
    error = np.abs(_covariance(scatter(whitened.select("whitened", weight.alias("weight")), np.zeros(kept)))
                   - np.eye(kept)).max()

    # Fewer than COMMON_SHARE vectors can be so common.
    common = [r["name"] for r in whitened.where(
        F.col("copies") * COMMON_SHARE > length["rows"]).select("name").collect()]
    is_common = F.col("name").isin(common)
    dealt = rows.select("key", *names).withColumn("part", F.when(
        is_common, F.pmod(F.xxhash64("key", F.spark_partition_id()), F.lit(SPREAD))).otherwise(0))
    spread = whitened.withColumn("part", F.explode(F.when(
        is_common, F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).otherwise(
        F.array(F.lit(0).cast("long")))))
    shares = (values[:kept] / values.sum()).tolist()
    return dealt.join(spread, ["name", "name2", "part"]).select(
        F.col("key").alias(key), "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        key, (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(shares), F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))

"""Shared fixtures: one local Spark session and DuckDB views over the sample tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from flowlens.session import build_session

TABLES = ["packet_records", "capture_files", "flow_records", "flow_lines", "attack_records",
          "attack_lines", "app_rules"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].astype(object).itertuples(index=False):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def collect_pandas(df) -> pd.DataFrame:
    """Spark rows as an object-typed frame, keeping NULL apart from NaN."""
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Same column set and the same multiset of rows, floats compared with a tolerance."""
    assert sorted(actual.columns) == sorted(expected.columns), (actual.columns, expected.columns)
    cols = list(expected.columns)
    a = sorted(rows_of(actual, cols), key=_key)
    e = sorted(rows_of(expected, cols), key=_key)
    assert len(a) == len(e), (len(a), len(e))
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not bad, bad[:5]

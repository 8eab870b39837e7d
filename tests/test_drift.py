"""Feature drift against a plain comparison of both distributions at every value."""

from __future__ import annotations

import random

import numpy as np
import pytest

from flowlens.operators.drift import feature_drift
from flowlens.plans.detectors import sensor_drift_report
from flowlens.schemas import FEATURE_COLUMNS

FLOWS = "application_name string, known boolean, a double, b long"


def plain_distance(known, new):
    known, new = (np.nan_to_num(np.array(x, dtype=float), nan=0.0, posinf=np.inf, neginf=-np.inf)
                  for x in (known, new))
    return max(abs((known <= x).mean() - (new <= x).mean()) for x in np.concatenate([known, new]))


def test_drift_equals_plain_comparison(spark):
    pick = random.Random(5)
    odd = [None, float("nan"), float("inf"), -3.5, 0.0, -0.0, 1e-9, 1e15]
    rows = [(pick.choice("AB"), pick.random() < 0.6, pick.choice([*odd, pick.gauss(0, 2), pick.gauss(9, 900)]),
             pick.choice([None, 1, 2, pick.randrange(10**6)])) for _ in range(600)]
    rows += [("only known", True, 1.0, 1), ("only new", False, 1.0, 1)]
    found = {(r.application_name, r.feature): r for r in feature_drift(
        spark, spark.createDataFrame(rows, FLOWS), ["a", "b"]).collect()}
    assert sorted(found) == [("A", "a"), ("A", "b"), ("B", "a"), ("B", "b")]
    for (app, feature), row in found.items():
        known, new = ([r[2 if feature == "a" else 3] for r in rows if r[0] == app and r[1] is side]
                      for side in (True, False))
        assert (row.known_flows, row.new_flows) == (len(known), len(new))
        assert row.distance == pytest.approx(plain_distance(known, new), abs=1e-12)
        assert row.new_missing == pytest.approx(np.mean([x is None or x != x for x in new]))


def test_equal_and_disjoint_sides(spark):
    same = [("A", side, float(x), x) for x in range(5) for side in (True, False, False)]
    apart = [("B", side, 5.0 + side, 7) for side in (True, False)]
    found = {(r.application_name, r.feature): r.distance for r in feature_drift(
        spark, spark.createDataFrame(same + apart, FLOWS), ["a", "b"]).collect()}
    assert found == {("A", "a"): 0.0, ("A", "b"): 0.0, ("B", "a"): 1.0, ("B", "b"): 0.0}


def test_report_covers_every_feature(spark, folder):
    rows = sensor_drift_report(spark, folder).collect()
    assert {r.feature for r in rows} == set(FEATURE_COLUMNS)
    assert all(0 <= r.distance <= 1 and r.known_flows and r.new_flows for r in rows)

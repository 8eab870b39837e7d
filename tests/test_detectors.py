"""Detectors checked against plain NumPy versions of the same definitions."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators import evaluate as ev
from flowlens.operators import knn
from flowlens.operators import splits as sp
from flowlens.operators.bayes import holdout_task, nb_parameters
from flowlens.operators.knn import nearest_neighbours
from flowlens.plans import detectors
from flowlens.schemas import FEATURE_COLUMNS
from flowlens.session import checkpoint_root, stored


@pytest.fixture(scope="module")
def split_rows(spark, folder):
    rows = detectors._splits(spark, folder).select(
        "flow_id", "application_name", "label", "split", "fold", "features").collect()
    return rows


def _arrays(rows):
    ids = np.array([r.flow_id for r in rows], dtype=np.int64)
    x = np.array([r.features for r in rows], dtype=np.float32).astype(np.float64)
    y = np.array([r.label for r in rows], dtype=np.int64)
    return ids, x, y


def test_split_sizes_follow_the_rule(split_rows):
    by_app = {}
    for r in split_rows:
        by_app.setdefault(r.application_name, []).append(r)
    for app, rows in by_app.items():
        n = len(rows)
        n_test = math.ceil(n * 20 / 100)
        n_train = n - n_test
        counts = {c: sum(1 for r in rows if r.label == c) for c in (0, 1)}
        base = {c: counts[c] * n_train // n for c in counts}
        rem = {c: counts[c] * n_train % n for c in counts}
        left = n_train - sum(base.values())
        for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
            base[c] += 1
        for c in counts:
            got = sum(1 for r in rows if r.label == c and r.split == "train")
            assert got == base[c], (app, c)
        train = [r for r in rows if r.split == "train"]
        assert all(r.fold in range(1, 6) for r in train)
        assert all(r.fold is None for r in rows if r.split == "test")


def test_imap_like_split_and_ssh_like_folds(spark):
    # Made-up rows with the class counts of the published IMAP and SSH splits.
    imap = [(i, "IMAP", 1 if i < 258 else 0) for i in range(483)]
    ssh = [(10_000 + i, "SSH", 1 if i < 3 else 0) for i in range(25_855)]
    df = spark.createDataFrame(imap + ssh, "flow_id bigint, application_name string, label int")
    out = sp.stratified_split(df).collect()
    imap_test = [r for r in out if r.application_name == "IMAP" and r.split == "test"]
    assert sum(1 for r in imap_test if r.label == 0) == 45
    assert sum(1 for r in imap_test if r.label == 1) == 52
    ssh_train = [r for r in out if r.application_name == "SSH" and r.split == "train"]
    assert sum(1 for r in ssh_train if r.label == 0) == 20_682
    ssh_attack_folds = sorted(r.fold for r in out if r.application_name == "SSH"
                              and r.label == 1 and r.split == "train")
    assert ssh_attack_folds == [3, 4]


def test_split_does_not_depend_on_partitioning(spark):
    rows = [(i, "DNS" if i % 3 else "HTTP", int(i % 17 == 0)) for i in range(3000)]
    df = spark.createDataFrame(rows, "flow_id bigint, application_name string, label int")
    a = {(r.flow_id, r.split, r.fold) for r in sp.stratified_split(df.repartition(1)).collect()}
    b = {(r.flow_id, r.split, r.fold) for r in sp.stratified_split(df.repartition(13)).collect()}
    assert a == b


def test_standard_scale_matches_numpy(spark, folder):
    vec = detectors.assemble_vectors(spark, folder).collect()
    scaled = {r.flow_id: r.features for r in detectors.standard_scale(spark, folder).collect()}
    x = np.array([r.features for r in vec], dtype=np.float64)
    mean, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    expect = ((x - mean) / sd).astype(np.float32)
    got = np.array([scaled[r.flow_id] for r in vec], dtype=np.float32)
    assert np.allclose(got, expect, rtol=1e-5, atol=1e-5)
    assert len(vec[0].features) == len(FEATURE_COLUMNS)


def test_knn_matches_brute_force(spark, split_rows):
    app = "HTTP"
    rows = [r for r in split_rows if r.application_name == app]
    test = [r for r in rows if r.split == "test"]
    train = [r for r in rows if r.split == "train"]
    tid, tx, ty = _arrays(train)
    qid, qx, _ = _arrays(test)
    df = spark.createDataFrame(rows)
    got = nearest_neighbours(
        df.where("split = 'test'").select(F.col("flow_id").alias("qid"), "application_name",
                                          "features"),
        df.where("split = 'train'").select(F.col("flow_id").alias("tid"), "application_name",
                                           "features", "label"),
        k=5, block_rows=64, cell_rows=32).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r.qid, []).append((r.neighbour_rank, r.tid, r.distance))
    for i, q in enumerate(qid):
        d = np.sqrt(((qx[i][None, :] - tx) ** 2).sum(axis=1))
        order = np.lexsort((tid, d))[:5]
        expect = [int(t) for t in tid[order]]
        mine = [t for _, t, _ in sorted(by_q[int(q)])]
        assert mine == expect
        assert np.allclose([x for _, _, x in sorted(by_q[int(q)])], d[order])


def test_knn_leaves_own_fold_out(spark):
    # Made-up two-dimensional points: two folds far apart.
    rows = [(i, "A", [float(i), 0.0], 0, 1 if i < 5 else 2) for i in range(10)]
    df = spark.createDataFrame(rows, "id bigint, application_name string, "
                               "features array<float>, label int, fold int")
    got = nearest_neighbours(
        df.select(F.col("id").alias("qid"), "application_name", "features", "fold"),
        df.select(F.col("id").alias("tid"), "application_name", "features", "label", "fold"),
        k=3, exclude_col="fold").collect()
    for r in got:
        assert (r.qid < 5) != (r.tid < 5)


def _brute_force_knn(queries, train, k):
    """Per query id: the k (tid, distance) pairs by distance then tid, same group and an
    exclusion value different from the query's."""
    out = {}
    for qid, group, qf, qex in queries:
        cands = []
        for tid, tgroup, tf, _label, tex in train:
            if tgroup != group or tex == qex:
                continue
            a = np.asarray(qf, dtype=np.float32).astype(np.float64)
            b = np.asarray(tf, dtype=np.float32).astype(np.float64)
            cands.append((float(np.sqrt(((a - b) ** 2).sum())), tid))
        cands.sort()
        out[qid] = [(t, d) for d, t in cands[:k]]
    return out


def test_pruned_knn_matches_brute_force_on_awkward_groups(spark):
    # Made-up points: a large clustered group with one point repeated many times (a hot
    # radius), exact distance ties, a group with fewer rows than k, two exclusion folds and
    # queries far outside the training range.
    rng = np.random.default_rng(7)
    train, queries = [], []
    tid = 0
    for centre in ([0.0, 0.0, 0.0], [5.0, 5.0, 0.0], [-3.0, 8.0, 2.0]):
        for _ in range(150):
            point = (np.asarray(centre) + rng.normal(0, 0.5, 3)).round(2).tolist()
            train.append((tid, "big", point, int(rng.integers(0, 2)), tid % 2))
            tid += 1
    for _ in range(200):
        train.append((tid, "big", [1.0, 1.0, 1.0], tid % 2, tid % 2))
        tid += 1
    for point in ([1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [-1.0, 0.0, 0.0]):
        train.append((tid, "big", point, 1, 2))
        tid += 1
    for i in range(3):
        train.append((tid, "tiny", [float(i), 0.0, 0.0], 0, 0))
        tid += 1
    qid = 10_000
    for point in ([0.0, 0.0, 0.0], [1.0, 1.0, 1.0], [40.0, -40.0, 3.0], [5.0, 5.0, 0.0]):
        for fold in (0, 1, 2):
            queries.append((qid, "big", point, fold))
            qid += 1
    for _ in range(60):
        centre = [0.0, 0.0, 0.0] if rng.random() < 0.5 else [5.0, 5.0, 0.0]
        point = (np.asarray(centre) + rng.normal(0, 1.0, 3)).round(2).tolist()
        queries.append((qid, "big", point, int(rng.integers(0, 3))))
        qid += 1
    queries.append((qid, "tiny", [0.5, 0.0, 0.0], 9))
    queries.append((qid + 1, "none", [0.0, 0.0, 0.0], 9))

    q_df = spark.createDataFrame(queries, "qid bigint, application_name string, "
                                 "features array<float>, fold int")
    t_df = spark.createDataFrame(train, "tid bigint, application_name string, "
                                 "features array<float>, label int, fold int")
    got = nearest_neighbours(q_df, t_df, k=5, block_rows=32, cell_rows=16, exclude_col="fold").collect()
    mine = {}
    for r in sorted(got, key=lambda r: (r.qid, r.neighbour_rank)):
        mine.setdefault(r.qid, []).append((r.tid, r.distance))
    expect = _brute_force_knn(queries, train, 5)
    for q, pairs in expect.items():
        assert [t for t, _ in mine.get(q, [])] == [t for t, _ in pairs], q
        assert np.allclose([d for _, d in mine.get(q, [])], [d for _, d in pairs])
    assert len(mine.get(qid, [])) == 3
    assert qid + 1 not in mine


def test_knn_stores_about_as_many_rows_as_it_is_given(spark, monkeypatch):
    # Made-up points, enough for several leaves of the search tree.
    rng = np.random.default_rng(11)
    points = rng.normal(size=(6000, 4)).astype(np.float32)
    rows = spark.createDataFrame([(i, "A", p.tolist(), i % 2) for i, p in enumerate(points)],
                                 "id bigint, application_name string, features array<float>, label int")
    written = []

    def counted(session, table, name):
        kept = stored(session, table, name)
        written.append(kept.count())
        return kept

    monkeypatch.setattr(knn, "stored", counted)
    got = knn.nearest_neighbours(
        rows.where("id < 2000").select(F.col("id").alias("qid"), "application_name", "features"),
        rows.where("id >= 2000").select(F.col("id").alias("tid"), "application_name", "features", "label")
    ).orderBy("qid", "neighbour_rank").collect()
    assert sum(written) <= 1.5 * len(points)
    q, t = points[:2000].astype(np.float64), points[2000:].astype(np.float64)
    far = sum((q[:, j:j + 1] - t[:, j]) ** 2 for j in range(4))
    expect = np.argsort(far, axis=1, kind="stable")[:, :5] + 2000
    assert [r.tid for r in got] == expect.ravel().tolist()


def test_neighbour_search_compares_a_query_with_few_boxes(monkeypatch):
    # Made-up points in at least 64 leaves.
    rng = np.random.default_rng(5)
    points, q = rng.random((1 << 15, 3)), rng.random((1000, 3))
    compared, within = [], knn._within

    def counted(gaps, bound):
        compared.append(np.size(gaps))
        return within(gaps, bound)

    monkeypatch.setattr(knn, "_within", counted)
    best, row = knn._Leaves(points, np.zeros(len(points), dtype=np.int64)).search(
        q, np.full(len(q), -1), np.full(len(q), np.inf), 5)
    assert sum(compared) < 40 * len(q)
    far = sum((q[:, j:j + 1] - points[:, j]) ** 2 for j in range(3))
    assert (row == np.argsort(far, axis=1, kind="stable")[:, :5]).all()
    assert (best == np.sqrt(np.take_along_axis(far, row, axis=1))).all()


def test_alarm_curve_leaves_only_its_result_on_disk(spark, folder):
    root = checkpoint_root(spark)
    before = set(os.listdir(root))
    curve = detectors.alarm_threshold_curve(spark, folder)
    left = set(os.listdir(root)) - before
    assert [name.rsplit("-", 1)[0] for name in left] == ["alarm_curve"]
    assert curve.count() > 0


def test_naive_bayes_matches_numpy(spark, split_rows):
    app = "HTTP"
    rows = [r for r in split_rows if r.application_name == app and r.split == "train"]
    _, x, y = _arrays(rows)
    lo, hi = x.min(axis=0), x.max(axis=0)
    rng = np.where(hi - lo == 0, 1.0, hi - lo)
    xs = (x - lo) / rng
    df = spark.createDataFrame(rows).withColumn("fold", F.lit(1))
    params = {r.label: r for r in nb_parameters(df, holdout_task()).collect()}
    for c in (0, 1):
        s = xs[y == c].sum(axis=0)
        theta = np.log((s + 1) / (s.sum() + x.shape[1]))
        assert np.allclose(params[c].log_theta, theta, rtol=1e-9, atol=1e-9)
        assert math.isclose(params[c].log_prior, math.log((y == c).mean()), rel_tol=1e-12)


def test_scores_obey_count_laws(spark, folder):
    splits = detectors._splits(spark, folder)
    scores = ev.score(ev.predict(splits)).collect()
    summary = {r.application_name: r for r in sp.split_summary(splits).collect()}
    for r in scores:
        if r.scheme == "holdout":
            assert r.tp + r.fn == summary[r.application_name].test_attacks
            assert r.fp + r.tn == (summary[r.application_name].test_rows
                                   - summary[r.application_name].test_attacks)
        n = r.tp + r.fp + r.fn + r.tn
        assert math.isclose(r.accuracy, (r.tp + r.tn) / n)
        assert math.isclose(r.f1, 2 * r.tp / (2 * r.tp + r.fp + r.fn) if r.tp else 0.0)

"""Grid neighbour search against brute force, and SMOTE invariants."""

import tempfile

import numpy as np
import pytest

from tessera.operators.neighbours import dense_index, nearest_neighbours, smote

FEATURES = ["x", "y", "z"]


def _rows():
    """Clustered points, exact repeats, equal-distance ties, a far outlier and null features."""
    rng = np.random.default_rng(3)
    rows = []
    rid = 0
    for centre in ((0, 0, 0), (5, 5, 5), (0.1, 4.0, -2.0)):
        for p in rng.normal(centre, 0.3, size=(40, 3)):
            rows.append((f"r{rid}", 1, *map(float, p)))
            rid += 1
    for _ in range(6):  # the same vector six times
        rows.append((f"r{rid}", 1, 1.0, 1.0, 1.0))
        rid += 1
    for p in ((2.0, 2.0, 2.0), (2.0, 2.0, 3.0), (2.0, 2.0, 1.0), (2.0, 3.0, 2.0)):  # ties around (2,2,2)
        rows.append((f"r{rid}", 1, *p))
        rid += 1
    rows.append((f"r{rid}", 1, 400.0, -300.0, 50.0))  # far away from everything
    rid += 1
    rows.append((f"r{rid}", 1, None, 1.0, 2.0))  # cannot take part
    rid += 1
    for p in rng.normal((1, 1, 1), 2.0, size=(400, 3)):
        rows.append((f"r{rid}", 0, *map(float, p)))
        rid += 1
    return rows


def _brute_force(vectors: np.ndarray, k: int):
    """Sorted k smallest distances to other distinct vectors, per distinct vector.

    Features are standardised by the mean and spread of all rows, repeats included.
    """
    uniq = np.unique(vectors, axis=0)
    mean = vectors.mean(axis=0)
    std = vectors.std(axis=0)
    std[std == 0] = 1.0
    z = (uniq - mean) / std
    out = {}
    for i, v in enumerate(uniq):
        d = np.sqrt(((z - z[i]) ** 2).sum(axis=1))
        d = np.delete(d, i)
        out[tuple(v)] = np.sort(d)[:k]
    return out


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), "id string, label int, x double, y double, z double")


def test_neighbours_match_brute_force(spark, frame):
    k = 5
    minority = frame.filter("label = 1")
    got = nearest_neighbours(minority, FEATURES, tempfile.mkdtemp(prefix="nn-"), k=k).collect()
    pts = np.array([r[2:] for r in _rows() if r[1] == 1 and None not in r[2:]], dtype=float)
    want = _brute_force(pts, k)
    by_vector = {}
    for row in got:
        by_vector.setdefault((row["x"], row["y"], row["z"]), []).append((row["nb_rank"], row["distance"]))
    assert set(by_vector) == set(want)
    for vec, items in by_vector.items():
        items.sort()
        assert [r for r, _ in items] == list(range(1, len(items) + 1))
        dists = np.array([d for _, d in items])
        assert np.allclose(dists, want[vec], atol=1e-9), vec


def test_few_vectors_give_what_exists(spark):
    df = spark.createDataFrame([("a", 1.0, 0.0), ("b", 2.0, 0.0), ("c", 2.0, 0.0)], "id string, x double, y double")
    got = nearest_neighbours(df, ["x", "y"], tempfile.mkdtemp(prefix="nn-"), k=5).collect()
    assert sorted((r["x"], r["nb_x"]) for r in got) == [(1.0, 2.0), (2.0, 1.0)]


def test_dense_index_numbers_every_row_once(spark):
    df = spark.range(0, 5000).selectExpr("cast(id as string) as key")
    idx = [r["_index"] for r in dense_index(df, "key", buckets=16).collect()]
    assert sorted(idx) == list(range(5000))


def test_smote_balances_and_interpolates(spark, frame):
    k = 5
    out = smote(frame, "id", "label", FEATURES, tempfile.mkdtemp(prefix="smote-"), minority=1, k=k)
    rows = out.collect()
    originals = [r for r in rows if not r["is_synthetic"]]
    synthetic = [r for r in rows if r["is_synthetic"]]
    assert len(originals) == len(_rows())
    counts = {0: 0, 1: 0}
    for r in rows:
        counts[r["label"]] += 1
    assert counts[0] == counts[1]
    assert all(r["label"] == 1 for r in synthetic)
    pts = np.array([r[2:] for r in _rows() if r[1] == 1 and None not in r[2:]], dtype=float)
    uniq = np.unique(pts, axis=0)
    mean, std = pts.mean(axis=0), pts.std(axis=0)
    parent_of = {r[0]: np.array(r[2:], dtype=float) for r in _rows() if r[1] == 1 and None not in r[2:]}
    assert {r["id"] for r in synthetic} <= set(parent_of)
    for r in synthetic:
        x = parent_of[r["id"]]
        p = np.array([r["x"], r["y"], r["z"]])
        zx = (x - mean) / std
        dz = np.sqrt((((uniq - mean) / std - zx) ** 2).sum(axis=1))
        kth = np.sort(dz[dz > 0])[k - 1]
        near = uniq[(dz > 0) & (dz <= kth + 1e-12)]
        # p lies on the segment from the parent to one of its nearest neighbours
        ok = False
        for nb in near:
            seg = nb - x
            g = float(np.dot(p - x, seg) / np.dot(seg, seg))
            if -1e-9 <= g < 1 + 1e-9 and np.allclose(x + g * seg, p, atol=1e-6):
                ok = True
                break
        assert ok, (r["id"], p)


def test_smote_is_repeatable(spark, frame):
    a = smote(frame, "id", "label", FEATURES, tempfile.mkdtemp(prefix="smote-"), minority=1, k=3)
    b = smote(frame, "id", "label", FEATURES, tempfile.mkdtemp(prefix="smote-"), minority=1, k=3)
    def ordered(df):
        return sorted(map(tuple, df.collect()), key=lambda t: (t[0], -1 if t[1] is None else t[1]))
    assert ordered(a) == ordered(b)


def test_smote_runs_the_plan_of_its_rows_once(frame, tmp_path):
    frame.write.parquet(str(tmp_path / "source"))
    source = frame.sparkSession.read.parquet(str(tmp_path / "source"))
    out = smote(source, "id", "label", FEATURES, str(tmp_path / "work"), minority=1, k=3)
    assert out.inputFiles() and all("/work/" in path for path in out.inputFiles())

import numpy as np

from hosplink.llm import near_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def _rows(seed=1, groups=60, dim=32):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        base = rng.standard_normal(dim)
        for _ in range(int(rng.integers(1, 9))):
            v = base + rng.standard_normal(dim) * rng.choice([0, 0.05, 0.12, 0.2])
            rows.append((len(rows), [float(np.float32(x)) for x in v], int(g % 3), "x"))
    odd = [None, [], [0.0] * dim, [float("nan")] * dim, [None] * dim, [float("inf")] + [1.0] * (dim - 1), [1.0, 2.0], [1.0, 2.0], [2.0, 4.0]]
    rows += [(len(rows) + i, v, 1, None) for i, v in enumerate(odd)]
    rows += [(len(rows), rows[0][1], None, None), (len(rows) + 1, rows[0][1], 2, None), (len(rows) + 2, rows[0][1], 0, None)]
    return rows


def _brute(rows):
    ok = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) and y is not None for _, v, y, _ in rows]
    near = np.zeros((len(rows), len(rows)), bool)
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if i != j and ok[i] and ok[j] and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1]), np.array(b[1])
                near[i, j] = x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98
    ids = np.array([r[0] for r in rows])
    label = nv.tied(near)
    return {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(1), ids[label], strict=True)}


def test_links_and_groups_equal_brute_force(spark, monkeypatch):
    rows = _rows()
    frame = spark.createDataFrame(rows, SCHEMA)
    for leaf, block in ((2000, 1000), (60, 7)):
        monkeypatch.setattr(nv, "LEAF", leaf)
        monkeypatch.setattr(nv, "BLOCK", block)
        got = {r.vec_id: (r.n_links, r.component_id) for r in nv.near_vector_groups(frame).collect()}
        assert got == _brute(rows)


def test_empty_table(spark):
    assert nv.near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0

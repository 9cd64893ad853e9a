import math

import numpy as np
import pytest

from marketlens.llm import quantised_links as ql


def brute(rows, threshold=0.9):
    ok = {i: np.array(v, np.float64) for i, v in rows
          if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    links = {i: [j for j in ok if j != i and len(ok[i]) == len(ok[j])
                 and ok[i] @ ok[j] / math.sqrt(ok[i] @ ok[i]) / math.sqrt(ok[j] @ ok[j]) >= threshold] for i in ok}
    root = {i: i for i, _ in rows}
    for _ in ok:
        for i in ok:
            root[i] = min([root[i], *(root[j] for j in links[i])])
    return {i: (len(links.get(i, [])), root[i], root[i] == i) for i, _ in rows}


@pytest.mark.parametrize("kind", ["float", "double"])
def test_links_equal_brute_force(spark, monkeypatch, kind):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(20, 16))
    near = np.repeat(base, 12, axis=0) + rng.normal(size=(240, 16)) * np.repeat(rng.uniform(0, 0.5, 240), 16).reshape(240, 16)
    vectors = np.concatenate([near, rng.normal(size=(100, 16)), np.eye(16) * 1e-3]).astype(np.float32)
    rows = [(i * 3 % 1009, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000 + i, vectors[0].tolist()) for i in range(30)]
    nan, inf = float("nan"), float("inf")
    rows += [(3000, None), (3001, []), (3002, [0.0] * 16), (3003, [nan] * 16), (3004, [inf] + [1.0] * 15),
             (3005, [None] + [1.0] * 15), (3006, [1.0, 2.0]), (3007, [1.0, 2.1]), (3008, [1e-30, 2e-30])]
    for tile in (4096, 50):
        monkeypatch.setattr(ql, "TILE", tile)
        got = ql.similar_vectors(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == brute(rows)
        assert len(got) == len(rows)


def test_error_bound_holds():
    rng = np.random.default_rng(7)
    unit = rng.normal(size=(300, 32)) * rng.uniform(0, 1, size=(300, 32)) ** 4
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    q, scale, lost = ql.quantise(unit)
    near = (q.astype(float) * scale[:, None]) @ (q.astype(float) * scale[:, None]).T
    assert (np.abs(near - unit @ unit.T) <= lost[:, None] + (1 + lost[:, None]) * lost + 1e-12).all()


def test_empty_and_repeated_rows(spark):
    schema = "vec_id long, embedding array<float>, label int, key int"
    assert ql.similar_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [1.0, 0.0], 1, 1), (1, [1.0, 0.0], 1, 1), (None, [1.0, 0.0], 1, 1)]
    got = ql.similar_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in got) == [(0, 0, 0), (1, 1, 1), (1, 1, 1)]


def test_tiles_do_not_depend_on_partitions(spark, monkeypatch):
    """Vectors of two dimensions fill the same tiles whether they lie in 1 or in 40 partitions."""
    monkeypatch.setattr(ql, "TILE", 100)
    rows = spark.createDataFrame([(i, [float(i), 1.0] + [2.0] * (i % 2)) for i in range(300)], "vec_id long, embedding array<double>")
    for partitions in (1, 40):
        tiles = ql.pack_tiles(rows.repartition(partitions).selectExpr("vec_id node", "1L copies", "embedding vector"))
        assert sorted((t.dim, t.number, len(t.ids) // 8) for t in tiles.collect()) == [
            (2, 0, 100), (2, 1, 50), (3, 0, 100), (3, 1, 50)]

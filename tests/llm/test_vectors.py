import numpy as np

from larder.llm.vectors import link_vectors


def test_links_equal_brute_force(spark):
    r = np.random.default_rng(2)
    base = r.normal(size=(40, 32))
    x = np.repeat(base, 10, axis=0) + r.normal(size=(400, 32)) * 0.2
    x[7] = x[3]
    label = np.arange(400) // 10 % 3
    cosine = (x @ x.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))
    linked = (cosine >= 0.93) & (label[:, None] == label) & ~np.eye(400, dtype=bool)
    vectors = spark.createDataFrame([(k, v.tolist(), int(label[k])) for k, v in enumerate(x)], "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r for r in link_vectors(vectors).collect()}
    assert sum(r.n_links for r in found.values()) >= 0.98 * linked.sum() > 0
    assert all(found[k].n_links <= linked[k].sum() for k in found)
    assert found[7].component_id == found[3].component_id


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, None, 1), (5, [0.0, 0.0], 1), (6, [1.0, None], 1), (7, [float("nan"), 1.0], 1), (8, [1.0, 0.0], None), (9, [], 1), (10, [1.0, 0.0, 0.0], 1), (11, [1.0, 0.0], 1)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<double>, label int, cell int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(vectors).collect()}
    assert found == {k: (2, 1, k == 1) if k in (1, 2, 11) else (0, k, True) for k in range(1, 12)}
    assert link_vectors(vectors.limit(0)).count() == 0

import numpy as np
from pyspark.sql import functions as F

from larder.llm import negatives
from larder.llm.negatives import mine_negatives, spanning_tree


def brute_force(rows, every):
    rows = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, v, label in rows}
    found = set()
    for a in (i for i in rows if i % every == 0):
        scored = sorted((-int(v @ rows[a][1]), i, label) for i, (label, v) in rows.items() if i != a)
        positives = [(-s, i) for s, i, label in scored if label == rows[a][0]][:5]
        for score, positive in positives:
            hard = [(-s, i) for s, i, label in scored if label != rows[a][0] and 80 * score <= -100 * s <= 100 * score][:5]
            found |= {(a, positive, rank + 1, i, score, s) for rank, (s, i) in enumerate(hard)}
    return found


def test_equals_brute_force_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(negatives, "ROW_BLOCK", 150)
    r = np.random.default_rng(3)
    centres = r.normal(size=(12, 16))
    x = centres[r.integers(0, 12, 600)] + r.normal(size=(600, 16)) * 0.3
    x[100:160] = x[100]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(k, v.tolist(), int(r.integers(0, 4))) for k, v in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = [tuple(row) for row in mine_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert set(found) == brute_force(rows, 10) and len(found) == len(set(found)) > 500
    # Blocks must also meet where small shuffle partitions aren't put together.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert {tuple(row) for row in mine_negatives(table, F.col("vec_id") % 10 == 0).collect()} == set(found)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_large_components_take_part_exactly(spark):
    # Vectors made up for the test; scores of the large ones pass 2**53.
    r = np.random.default_rng(5)
    x = np.abs(r.normal(size=(200, 8))) + 1
    x[::2] *= 5000
    x[::5] *= 40
    x[20:30] = x[20]
    rows = [(k, v.tolist(), int(r.integers(0, 3))) for k, v in enumerate(x)]
    found = [tuple(row) for row in mine_negatives(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), F.col("vec_id") % 10 == 0).collect()]
    assert set(found) == brute_force(rows, 10) and len(found) == len(set(found)) > 100
    assert max(row[4] for row in found) > 2**54


def test_tree_connects_all_points_with_the_shortest_edges():
    points = np.array([[0.0, 0], [10, 0], [1, 0], [11, 1], [0, 0]])
    tree = spanning_tree(points)
    assert [t[0] for t in tree] == [0, 4, 2, 1, 3] and tree[0][1] == -1
    assert np.allclose([t[2] for t in tree], [0, 0, 1, 9, 2**0.5])


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [0.9, 0.0], 1), (2, [0.8, 0.1], 2), (2, [0.8, 0.1], 2), (2, [0.9, 0.0], 3), (3, [0.8, 0.0], None), (None, [0.8, 0.0], 2)]
    rows += [(4, None, 2), (5, [], 2), (6, [0.8, None], 2), (7, [0.8, nan], 2), (8, [inf, 0.0], 2), (9, [0.8, 0.0, 0.0], 2), (10, [-1.0, 0.0], 4), (11, [0.0, 0.0], 5)]
    table = spark.createDataFrame([(*r, "same") for r in rows], "vec_id bigint, embedding array<double>, label int, score string")
    found = mine_negatives(table, F.col("vec_id") % 10 == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 230 * 256, 204 * 256)]
    assert mine_negatives(table.limit(0), F.lit(True)).count() == 0

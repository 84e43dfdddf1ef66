import numpy as np

from plantilla.llm import nearest


def test_equals_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 7)
    monkeypatch.setattr(nearest, "SHARD", 10)
    monkeypatch.setattr(nearest, "FAN_IN", 3)
    table = np.random.default_rng(0).integers(-2, 3, (150, 3)).astype(float)  # few values, so many ties
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, vector array<double>")
    got = {}
    for r in nearest.top_k(rows.filter("vec_id % 10 = 0"), rows, 6).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    scores = table @ table.T
    for q in range(0, 150, 10):
        want = sorted((-scores[q, i], i) for i in range(150) if i != q)[:6]
        assert got[q] == [(i, -s) for s, i in want]


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [9.0, 9.0]), (6, [3.0]), (7, [1.0, 1.0]), (7, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = [(r["vec_id"], r["score"]) for r in nearest.top_k(table.filter("vec_id = 1"), table, 5).orderBy("rank").collect()]
    assert found == [(6, 3.0), (7, 3.0), (7, 3.0)]
    assert nearest.top_k(table.filter("false"), table, 5).count() == 0
    assert nearest.top_k(table, table.filter("false"), 5).count() == 0

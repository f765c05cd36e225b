import numpy as np

from martlet.llm import vector_links


def brute(rows, cosine=0.98):
    good = [v is not None and x is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and np.any(v) for _, v, x in rows]
    unit = [np.array(v, dtype=np.float32).astype(float) / np.linalg.norm(np.array(v, dtype=np.float32).astype(float)) if g else None for g, (_, v, _) in zip(good, rows)]
    near = [[i != j and good[i] and good[j] and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= cosine for j in range(len(rows))] for i in range(len(rows))]
    label = [r[0] for r in rows]
    for _ in rows:
        label = [min([label[i], *(label[j] for j in range(len(rows)) if near[i][j])]) for i in range(len(rows))]
    return {(rows[i][0], sum(near[i]), label[i], label[i] == rows[i][0]) for i in range(len(rows))}


def test_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(scale=0.12, size=16)).tolist(), i % 2) for i in range(260)]
    rows += [(300 + i, rows[0][1], 0) for i in range(5)] + [(310, rows[0][1], None), (311, None, 1), (312, [0.0] * 16, 1), (313, [], 1)]
    rows += [(314, [float("nan")] * 16, 1), (315, [None, *[1.0] * 15], 1), (316, [float("inf")] * 16, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as node", "2 as kept")
    for shard, block in ((16_384, 512), (40, 16)):
        monkeypatch.setattr(vector_links, "SHARD", shard)
        monkeypatch.setattr(vector_links, "QUERY_BLOCK", block)
        assert {tuple(r) for r in vector_links.link_vectors(df).collect()} == brute(rows)
    assert vector_links.link_vectors(df.limit(0)).count() == 0


def test_recall_in_a_large_group():
    rng = np.random.default_rng(1)
    unit = vector_links._unit(np.concatenate([rng.normal(size=(900, 64)), rng.normal(size=64) + rng.normal(scale=0.1, size=(600, 64))]))
    graph = vector_links.SmallWorld(unit)
    found = vector_links._links(graph, unit, unit[::7], 0.98, 0.99)
    true = unit[::7] @ unit.T >= 0.98
    assert sum(map(len, found)) >= 0.98 * true.sum() and all(t[f].all() for t, f in zip(true, found))


def test_a_graph_that_misses_vectors_is_not_trusted():
    rng = np.random.default_rng(2)
    unit = vector_links._unit(rng.normal(size=32) + rng.normal(scale=0.02, size=(90, 32)))
    graph = vector_links.SmallWorld(unit)
    graph.layers = [{i: np.zeros(0, dtype=np.int64) for i in range(90)}]  # no vector is tied to another
    found = vector_links._links(graph, unit, unit[:20], 0.98, 0.99)
    assert sum(map(len, found)) == (unit[:20] @ unit.T >= 0.98).sum() > 20


def test_audit_notices_lost_vectors_without_any_links():
    rng = np.random.default_rng(5)
    unit = vector_links._unit(rng.normal(size=(400, 32)))  # no two are alike
    near = vector_links.near_vectors(unit, 0.98, 16)
    assert ((near @ unit.T >= 0.98).sum(axis=1) == 1).all() and np.allclose(np.linalg.norm(near, axis=1), 1)
    graph = vector_links.SmallWorld(unit)
    graph.layers = [{i: np.zeros(0, dtype=np.int64) for i in range(400)}]
    asked = vector_links._unit(rng.normal(size=(40, 32)))
    asked[7] = vector_links._unit(unit[200:201] + 1e-3)[0]
    assert [len(f) for f in vector_links._links(graph, unit, asked, 0.98, 0.99)] == [int(i == 7) for i in range(40)]
    assert len(vector_links.near_vectors(np.ones((3, 1)), 0.98, 16)) == 3

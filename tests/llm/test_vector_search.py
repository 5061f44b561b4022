import numpy as np

from churnwise.llm.vector_search import Annuli, scores_to_reach, squared_norms, top_k


def brute_force(rows, k, scale):
    usable = [(i, np.floor(np.array(v, dtype=float) * scale)) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all()]
    found = {}
    for query, q in usable:
        if query % 10 == 0:
            scores = sorted((-int(q @ x), i) for i, x in usable if i != query)
            found[query] = [(i, -s) for s, i in scores[:k]]
    return found


def check(spark, rows, k=5, scale=1024):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in top_k(vectors, vectors.where("vec_id % 10 = 0"), k, scale).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == brute_force(vectors.toPandas()[["vec_id", "embedding"]].itertuples(index=False), k, scale)


def test_clustered_vectors_with_ties(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.05).round(1).tolist()) for i in range(700)]
    check(spark, rows + [(1000 + i, rows[3][1]) for i in range(300)])


def test_fewer_candidates_than_asked_for(spark):
    check(spark, [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.25])], k=10)


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (10, None), (20, [float("nan"), 1.0]), (30, [None, 1.0]), (40, [float("inf"), 1.0]), (3, [0.1, 0.2])]
    vectors = spark.createDataFrame([*rows, (None, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in top_k(vectors, vectors).orderBy("query_id").collect()] == [(0, 3), (3, 0)]
    assert top_k(vectors.limit(0), vectors).count() == 0
    assert top_k(vectors, vectors.limit(0)).count() == 0


def test_queries_reach_few_annuli_of_clustered_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(16, 8)) * 1000
    centres *= 3000 / np.sqrt(squared_norms(centres))[:, None]
    data = (centres[np.arange(3200) % 16] + rng.normal(size=(3200, 8)) * 20).astype(np.int64)
    annuli = Annuli(data[:16], data[:800])
    near, distance = annuli.nearest(data)
    place = annuli.of(near, distance)
    annuli.measure(spark.createDataFrame(list(zip(place.tolist(), distance.tolist(), squared_norms(data).tolist())), "annulus int, distance double, norm double"))
    ids = np.arange(0, 3200, 10)
    floor = scores_to_reach(ids, data[ids], 10, np.arange(800), data[:800])
    reach = annuli.within_reach(data[ids], floor)
    scores = data[ids] @ data.T
    for row, column in zip(*np.nonzero(scores >= floor[:, None])):
        assert reach[row, place[column]]
    assert reach.mean() < 0.15


def test_no_cross_join(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "vec_id long, embedding array<float>")
    plan = top_k(vectors, vectors)._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan

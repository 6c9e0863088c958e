import math

from pyspark.sql import functions as F

from orderlake.llm import vector_search
from orderlake.llm.vector_search import highest_inner_products

SCHEMA = "vec_id long, embedding array<float>, label int"


def _rows():
    """Made up: ties, ragged and empty vectors, rows that repeat, missing and unusable values."""
    vectors = [[math.sin(i * 7 + d * d) * (1 + i % 3) for d in range(8)] for i in range(300)]
    rows = [(i, v, i % 4) for i, v in enumerate(vectors)] + [(i + 300, vectors[i], 0) for i in range(50)]
    return rows + [(400, None, 1), (401, [1.0, None], 1), (402, [float("nan")] * 8, 1), (403, [float("inf"), 1.0], 1),
                   (404, [], 1), (405, [0.5], 1), (406, [2.0] * 12, None), (407, [0.0] * 8, 1), (407, [0.0] * 8, 1),
                   (None, [9.0] * 8, 1), (500, [0.0] * 8, 1), (600, [3e20, -1.0], 1)]


def _expected(rows, step, k):
    given = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for query, ours in given:
        if query % step == 0:
            scores = [(-sum(a * b for a, b in zip(ours, v)), i) for i, v in given if i != query]
            result += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


def test_equals_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    monkeypatch.setattr(vector_search, "QUERIES", 3)
    rows = [r for r in _rows() if r[0] != 600]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    floats = [tuple(r) for r in vectors.collect()]
    found = highest_inner_products(vectors.withColumn("score", F.lit("x")), F.col("vec_id") % 50 == 0, k=7)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == _expected(floats, 50, 7)


def test_scores_beyond_doubles_stay_exact(spark):
    rows = [(0, [3.0e5, 1.0]), (1, [9.0e6, 0.001]), (2, [9.0e6, 0.002]), (3, [-9.0e6, 5.0])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA.replace("float", "double"))
    found = highest_inner_products(vectors, F.col("vec_id") == 0)
    assert [(r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [
        (2, 307200000 * 9216000000 + 2048), (1, 307200000 * 9216000000 + 1024), (3, -307200000 * 9216000000 + 5242880)]


def test_fewer_rows_than_asked_for_and_none(spark):
    vectors = spark.createDataFrame(_rows()[:4], SCHEMA)
    assert highest_inner_products(vectors, F.col("vec_id") == 0).count() == 3
    assert highest_inner_products(vectors.where("false"), F.col("vec_id") == 0).count() == 0
    assert highest_inner_products(vectors, F.lit(False)).count() == 0


def test_reading_stops_early():
    import numpy as np

    vectors = np.zeros((4000, 2))
    vectors[:, 0] = np.arange(4000)
    lists = vector_search.SortedLists.build(np.arange(4000), vectors)
    lists.vectors = vectors.copy()
    lists.vectors[:3000] = np.nan  # a score of one of these would spoil the result
    ids, scores = lists.best(np.array([1.0, 0.0]), -1, 3)
    assert (ids.tolist(), scores.tolist()) == ([3999, 3998, 3997], [3999, 3998, 3997])

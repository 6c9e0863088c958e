import pytest
from pyspark.sql import functions as F

from orderlake.llm.source_mix import mix_sources, mixed_documents, source_targets


def plain_targets(sizes, weights, share, most):
    """Give out by weight, cap, and give the excess out again until nobody is above the cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [
    {"b": 100, "a": 10, None: 50, "ä": 7, "z": 300}, {"x": 5}, {"a": 0, "b": 10, "c": 10}, {"a": 1, "b": 1000, "c": 3}])
def test_targets_equal_step_by_step_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert got == pytest.approx(plain_targets(sizes, (3, 1, 2), 1.5, 2.0))


def test_mix_meets_targets_and_repeats_itself(spark, documents):
    plan = mix_sources(documents).cache()
    assert plan.agg(F.sum("rows")).first()[0] == documents.count()
    assert plan.where("copies < 0 or copies > 2").count() == 0
    assert plan.where("copies < floor(target / source_size) or copies > ceil(target / source_size)").count() == 0
    totals = plan.groupBy("source").agg(F.sum(F.expr("copies * size * rows")).alias("taken"), F.first("target")
                                        .alias("target"), F.max(F.expr("size * rows")).alias("largest"))
    assert totals.where("abs(taken - target) > largest").count() == 0
    again = mix_sources(documents.repartition(5)).select("id", "source", "size", "copies")
    assert again.exceptAll(plan.select("id", "source", "size", "copies")).count() == 0


def test_many_documents_pass_through_several_levels(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").otherwise("small")
                                     .alias("source"), F.repeat(F.lit("w "), (F.col("id") % 9 + 1).cast("int")).alias("text"))
    plan = mix_sources(docs)
    assert plan.count() == 20000
    totals = plan.groupBy("source").agg(F.sum(F.expr("copies * size")).alias("taken"), F.first("target").alias("target"))
    assert totals.where("abs(taken - target) > 9").count() == 0


def test_documents_decided_by_the_last_meeting_stay(spark):
    docs = spark.createDataFrame([(1, "w " * 100, "a"), (2, "w " * 100, "a")], "doc_id long, text string, source string")
    for seed in range(6):
        assert sorted(r["copies"] for r in mix_sources(docs, seed=seed).collect()) == [1, 2]


def test_documents_are_copied_as_planned(spark, documents):
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert mixed.count() == mix_sources(documents).agg(F.sum(F.expr("copies * rows"))).first()[0]
    assert mixed_documents(documents.where("false")).count() == 0
    assert mixed_documents(documents.where("text is null")).count() == 0

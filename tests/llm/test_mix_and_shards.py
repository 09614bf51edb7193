import numpy as np
from pyspark.sql import functions as F

from flowmart.llm import mixing, sharding
from tests.llm.texts import SCHEMA, rows


def test_shards_are_gapless_even_and_whole(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_IN_TASK", 10)
    docs = spark.createDataFrame(rows(), SCHEMA)
    found = sharding.shuffle_into_shards(docs, shards=3).collect()
    slots = [sorted(r["slot"] for r in found if r["shard"] == shard) for shard in range(3)]
    assert all(x == list(range(len(x))) for x in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows())
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


def test_every_place_is_equally_likely(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_IN_TASK", 100)
    found = sharding.shuffle_into_shards(spark.range(4000), shards=4, seed=5).toPandas()
    assert sorted(zip(found["shard"], found["slot"])) == [(a, b) for a in range(4) for b in range(1000)]
    # Neither shards nor places within them depend on where a row stood.
    assert abs(np.corrcoef(found["id"], found["slot"])[0, 1]) < 0.08
    quarters = found.groupby(["shard", found["id"] // 1000]).size()
    assert quarters.between(190, 310).all() and len(quarters) == 16


def test_matrix_has_the_given_sums_and_large_draws_their_law():
    matrix = np.array(sharding.communication_matrix([5, 0, 9, 7], [7, 7, 7], seed=1))
    assert matrix.sum(axis=1).tolist() == [5, 0, 9, 7] and matrix.sum(axis=0).tolist() == [7, 7, 7]
    random = np.random.default_rng(1)
    draws = [sharding.draw_hypergeometric(random, 7 * 10**8, 9 * 10**8, 3000) for _ in range(2000)]
    assert abs(np.mean(draws) - 1312.5) < 3 and abs(np.var(draws) - 738.3) < 80


def test_shortage_goes_to_siblings_before_ancestors():
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    weights = {("a",): 0.5, ("b",): 0.5}
    assert mixing.leaf_budgets(tokens, 400, weights, 1) == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}
    assert mixing.leaf_budgets({**tokens, ("a", "y"): 50}, 400, weights, 1)[("b", "z")] == 340


def test_each_leaf_takes_a_prefix_that_fills_its_budget(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).dropDuplicates(["doc_id"]).withColumn("size", mixing.words())
    mixed = mixing.mix(docs, {"source": F.col("source")}, F.col("size"), share=1.0, weights={("src1",): 3.0}, epochs=2)
    have = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum("size")).collect()}
    longest = docs.agg(F.max("size")).first()[0]
    budgets = mixing.leaf_budgets({(k,): v for k, v in have.items()}, sum(have.values()), {("src1",): 3.0}, 2)
    for source, tokens in mixed.groupBy("source").agg(F.sum("size")).collect():
        assert budgets[(source,)] - 1e-6 <= tokens <= budgets[(source,)] + longest
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert mixing.mix(docs.limit(0), {"source": F.col("source")}, F.col("size")).count() == 0


def test_total_that_fits_the_weights():
    tokens = {("a", "x"): 100, ("a", "y"): 200, ("b", "z"): 600, ("c", "z"): 0}
    assert mixing.fitting_total(tokens, {("a",): 0.25, ("b",): 0.75}) == 800
    assert mixing.fitting_total(tokens, {("a",): 0.5, ("b",): 0.5}) == 600
    assert mixing.fitting_total({("b", "z"): 5}, {("b",): 0.1}) == 5
    assert mixing.fitting_total({}, {}) == 0

import pytest
from pyspark.sql import functions as F

from plantilla.llm import mixing


def by_hand(sizes, weights, budget, passes):
    """Share, stop those above their limit, and share the rest again."""
    names = sorted(sizes, key=lambda n: (n is None, n))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    stopped, left = {}, budget * sum(sizes.values())
    while True:
        open_ = [n for n in names if n not in stopped]
        share = {n: left * weight[n] / sum(weight[m] for m in open_) for n in open_}
        above = [n for n in open_ if share[n] > passes * sizes[n]]
        if not above:
            return stopped | share
        for n in above:
            stopped[n] = passes * sizes[n]
            left -= stopped[n]


@pytest.fixture(scope="module")
def docs(spark):
    # invented: one source holds most rows, one is tiny, one has no name
    rows = [(i, "w " * (1 + i % 7), "hot" if i % 3 else ("b" if i % 2 else None)) for i in range(3000)] + [(9999, "few words", "a")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_targets_and_taken_words(docs):
    sized, plan = mixing.mix_plan(docs)
    found = {r["lane"]: r for r in plan.collect()}
    sizes = {r["lane"]: r["n"] for r in sized.groupBy("lane").agg(F.sum("size").alias("n")).collect()}
    want = by_hand({name[1:] if name else None: n for name, n in sizes.items()}, (3, 1, 2), 1.5, 2)
    for name, target in want.items():
        assert found[mixing_lane(name)]["target"] == pytest.approx(target)
    mixed = mixing.mix_documents(docs).withColumn("size", mixing.word_count("text"))
    taken = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    for name, target in want.items():
        assert abs(taken[name] - target) <= 30
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def mixing_lane(name):
    return "" if name is None else f"={name}"


def test_reruns_agree(docs):
    first, second = (sorted(r["doc_id"] for r in mixing.mix_documents(d).select("doc_id").collect()) for d in (docs, docs.repartition(5)))
    assert first == second


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    mixed = mixing.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert {r["doc_id"] for r in mixed.select("doc_id").collect()}.isdisjoint({3, 4, 5})
    assert mixing.mix_documents(no_docs).count() == 0


def test_a_long_document_at_the_cut_goes_to_the_nearer_side(spark):
    # invented: "long" has few documents of 1,000 words, the others many short ones
    rows = [(i, "w " * 1000, "long") for i in range(9)] + [(100 + i, "w " * 5, "ab"[i % 2]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized, plan = mixing.mix_plan(docs)
    taken = sized.join(plan, "lane").groupBy("lane", "target").agg(F.sum(F.col("size") * mixing.times_taken(F.col("place"), F.col("limits"))).alias("n"))
    off = {r["lane"]: abs(r["n"] - r["target"]) for r in taken.collect()}
    assert off["=long"] <= 500 and max(off.values()) <= 1000

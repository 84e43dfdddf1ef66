from collections import defaultdict

from plantilla.llm import recipes, simhash


def test_chunks_join_to_the_text_and_are_shared():
    data = b"".join(str(i * i).encode() for i in range(20_000))
    own = recipes.chunks(data)
    assert b"".join(own) == data and len(own) > 20
    assert len(set(own) & set(recipes.chunks(b"inserted " + data))) > len(own) * 0.8
    assert b"".join(recipes.chunks(b"x" * 100_000)) == b"x" * 100_000
    assert recipes.chunks(b"") == [b""]


def check(docs, found):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[(r["text"] or "").encode().lower()].append(r["doc_id"])
    largest = lambda ids: max((i for i in ids if i is not None), default=-1)
    want = sorted((len(ids), largest(ids)) for ids in groups.values())
    assert sorted((r["group_size"], largest([r["keep_id"]])) for r in found if r["kept"]) == want
    assert len(found) == docs.count()


def test_groups_of_equal_texts_with_odd_rows(odd_docs, no_docs):
    check(odd_docs, recipes.equal_texts(odd_docs).collect())
    assert recipes.equal_texts(no_docs).count() == 0
    kept = recipes.distinct_documents(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({(r["text"] or "").encode().lower() for r in odd_docs.collect()})


def test_chunks_that_share_a_hash_stay_apart(spark):
    docs = spark.createDataFrame([(i, f"text {i % 300}") for i in range(600)], "doc_id long, text string")
    # one-byte hashes: nearly every hash stands for several chunks
    check(docs, recipes.equal_texts(docs, hash_bytes=1).collect())


def test_rows_that_differ_in_nulls_or_hold_maps(spark):
    docs = spark.createDataFrame([(1, None, "x", {"a": 1}), (1, "x", None, {"a": 1}), (2, "y", None, None)], "doc_id long, text string, note string, more map<string, int>")
    assert recipes.distinct_documents(docs).count() == 3
    assert simhash.one_of_each_group(docs).count() == 3

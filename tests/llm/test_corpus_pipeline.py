import corpus_pipeline


def test_stages_on_odd_rows(spark, odd_docs, no_docs, tmp_path):
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        folder = f"{tmp_path}/{name}"
        docs.drop("ids").write.parquet(f"{folder}/documents.parquet")
        found = corpus_pipeline.run(spark, folder)
        assert found.columns == [*docs.drop("ids").columns, "ids", "n_tokens"]
        kept = {r["doc_id"] for r in found.select("doc_id").collect()}
        assert kept.isdisjoint({3, 4, 5}) and (kept or name == "none")
        assert len(kept & {1, 2}) <= 1

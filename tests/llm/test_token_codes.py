import numpy as np
from tokenizers import Tokenizer

from plantilla.llm import token_codes


def test_any_token_without_its_neighbours():
    ids = np.random.default_rng(0).choice([3, 200, 256, 40_000, 70_000, 2**31], 5000)
    segment = token_codes.Segment(token_codes.pack(ids))
    assert (segment.all() == ids).all()
    assert all(segment[i] == ids[i] for i in range(len(ids)))
    assert len(token_codes.Segment(token_codes.pack(np.zeros(0, np.uint32)))) == 0


def test_files_hold_what_the_library_gives(spark, odd_docs, no_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_codes, "SEGMENT_TOKENS", 50)
    path = str(tmp_path / "tokens")
    docs = odd_docs.union(spark.createDataFrame([(20, "a | b|c |\x1c <|endoftext|> ΑΣ", None, None, None, None)], odd_docs.schema))
    token_codes.write_tokens(docs, path, token_codes.tokenizer_file())
    segments = spark.read.parquet(path)
    found = token_codes.read_documents(segments).orderBy("start").collect()
    library = Tokenizer.from_file(token_codes.tokenizer_file())
    library.encode_special_tokens = True
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert [r["key"] for r in found] == sorted((r["doc_id"] for r in docs.collect()), key=lambda i: (i is not None, i))
    whole = []
    for row in found:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == library.encode(text[row["key"]], add_special_tokens=False).ids + [2]
        assert row["start"] == len(whole) and row["n_tokens"] == len(ids)
        whole += ids
    assert [token_codes.token_at(segments, i) for i in (0, 7, len(whole) - 1, len(whole), -1)] == [whole[0], whole[7], whole[-1], None, None]
    token_codes.write_tokens(no_docs, path + "-none", token_codes.tokenizer_file())
    assert token_codes.read_documents(spark.read.schema(segments.schema).parquet(path + "-none")).count() == 0

import base64
import random

import numpy as np
import pytest
import tiktoken

from plantilla.llm import byte_bpe


@pytest.fixture(scope="module")
def coders():
    with open(byte_bpe.rank_file(), "rb") as file:
        data = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    return byte_bpe.TextEncoder(data), library


def test_equals_the_library_on_invented_texts(coders):
    ours, library = coders
    pick = random.Random(1)
    texts = ["", "   ", "aaaa" * 400, "it's  I'll 're", "x\x1cy \x1c z", "日本語 " * 50, "###" * 200 + "ab", "a  b  c"]
    texts += ["".join(pick.choice(" \n\t\x1fab'1.é s") for _ in range(80)) for _ in range(500)]
    texts += ["".join(pick.choice("abcdenrst") for _ in range(n)) for n in (255, 257, 5000)]
    for text, ids in zip(texts, ours.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text)
        assert ours.pairs.decode(ids) == text.encode()


def test_forgetting_pieces_changes_nothing(coders):
    ours, library = coders
    small = byte_bpe.PieceRuns(ours._split_new, limit=5)
    for text in ("one two three four five six seven", "one two nine ten", "one two"):
        assert small.encode(byte_bpe.STRETCH.findall(text))[0].tolist() == library.encode_ordinary(text)


def test_columns_round_trip_with_odd_rows(odd_docs, no_docs):
    ranks = byte_bpe.rank_file()
    both = byte_bpe.decode_column(byte_bpe.encode_column(odd_docs, "text", ranks), "ids", ranks)
    rows = both.collect()
    assert len(rows) == odd_docs.count()
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in rows)
    assert all(len(np.frombuffer(r["ids"], "<u4")) > 0 for r in rows if r["text"])
    assert byte_bpe.encode_column(no_docs, "text", ranks).count() == 0

"""Token alignment against one made link by link.  All texts are made up."""

import hashlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from plantilla.llm import alignment
from plantilla.llm.token_codes import tokenizer_file

TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "the the the", "Ñandú 日本語 🙂🙂 emoji", " leading and  double  spaces ", "tab\there\nand lines\r\n",
    "<|endoftext|> and <s> are plain", "a" * 3000, " " * 700 + "x", "▁ the piece mark", None, "", "ﬁne ligature", "= " * 500, "the quick the quick",
]


def brute(docs):
    first = Tokenizer.from_file(tokenizer_file(name="byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(name="piece_bpe_32k.model"))
    letter = alignment.byte_of_character()

    def tokens(text):
        a = [(i, bytes(letter[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
        whole = (" " + text).encode()
        return (a, b) if text and b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])

    groups = []
    for _, text in docs:
        (a, b), own = tokens(text or ""), []
        while a:
            left, right = [a.pop(0)], [b.pop(0)]
            while (x := sum(len(t) for _, t in left)) != (y := sum(len(t) for _, t in right)):
                left.append(a.pop(0)) if x < y else right.append(b.pop(0))
            own.append(([i for i, _ in left], [i for i, _ in right]))
        groups.append(own)
    links = [Counter((i, j) for a, b in own for i in a for j in b) for own in groups]
    held = Counter(pair for own in links for pair in own)
    most = Counter()
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    text = lambda own: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
    return [
        (
            key, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), sum(link.values()),
            sum(n for pair, n in link.items() if held[pair] == most[pair[0]]), sum(n * held[pair] for pair, n in link.items()),
            hashlib.sha256(text(own).encode()).hexdigest() if own else "",
        )
        for (key, _), own, link in zip(docs, groups, links)
    ]


def test_registered_query_equals_brute_force(spark, tmp_path):
    docs = list(enumerate(TEXTS)) + [(1, TEXTS[1])]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = alignment.aligned_documents(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == sorted(brute(docs))


@pytest.mark.parametrize("at_once", [10**6, 40])
def test_counts_in_slices_and_odd_rows(spark, odd_docs, no_docs, at_once):
    files = tokenizer_file(name="byte_bpe_50k.json"), tokenizer_file(name="piece_bpe_32k.model")
    size = alignment.vocabulary_size(files[1])
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    aligned = alignment.written(alignment.align(odd_docs, *files), "aligned")
    found = alignment.with_strengths(aligned, size, at_once).select("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted(brute(docs), key=repr)
    assert alignment.with_strengths(alignment.written(alignment.align(no_docs, *files), "aligned"), size).count() == 0

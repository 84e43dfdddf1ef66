"""Ranked search against scores computed one document at a time.  All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from plantilla.llm.lexical import ranked_documents, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def brute(items, docs, k):
    split = lambda t: [w.translate(LOWER) for w in TERM.findall(t or "")]
    counts = [(key, Counter(split(text))) for key, text in docs]
    counts = [(key, c, sum(c.values())) for key, c in counts if c]
    n_docs, all_terms = len(counts), sum(n for _, _, n in counts)
    holding = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for key, c, n in counts:
            m = 100 - 50 + 50 * n * n_docs // all_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(split(text)) if c[t]
            )
            if score > 0:
                scored.append((-score, key is None, key))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scored, key=lambda s: s[:2] + (s[2] or 0,))[:k], 1)]
    return sorted(out, key=lambda r: (r[0] is None, r[0] or 0, r[1], repr(r)))


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1], repr(r)))


@pytest.mark.parametrize("at_once", [5000, 7])
def test_lists_equal_brute_force(spark, at_once):
    draw = random.Random(3)
    words = [f"{c}{i}" for i in range(40) for c in ("Wort", "ñu", "x")]
    # common words come often, and one item has more terms than a machine word has bits
    text = lambda n: draw.choice([" ", "-", "\n", ". "]).join(words[int(len(words) * draw.random() ** 3)] for _ in range(n))
    docs = [(i, text(draw.randrange(1, 60))) for i in range(900)]
    docs += [(1000 + i, docs[i][1]) for i in range(50)]
    items = [(i, text(draw.randrange(1, 20))) for i in range(15)] + [(99, " ".join(words[:90]))]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    assert found(search(spark.createDataFrame(items, "item_id long, text string"), df, 20, at_once=at_once)) == brute(items, docs, 20)


def test_odd_rows(spark, odd_docs, no_docs):
    items = [(1, "the Quick, lazy FOX"), (2, None), (3, "ñandú 日本"), (4, ""), (None, "one"), (5, "ONE two"), (5, "ONE two")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert found(search(asked, odd_docs)) == brute(items[:-1], docs, 50)
    assert search(asked, no_docs).count() == 0 and search(asked.limit(0), odd_docs).count() == 0


def test_registered_query(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = lambda name: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select("item_id" if name == "benchmark" else "doc_id", "text").collect()]
    assert found(ranked_documents(spark, folder)) == brute(rows("benchmark"), rows("documents"), 50)

"""MinHash groups against a comparison of all pairs.  All texts are made up."""

import random

import numpy as np
import pytest

from plantilla.llm.minhash import near_duplicates_by_shingles, shingle_groups, sketches


def brute(rows, width, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        spans = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)] or ([tuple(words)] if words else [])
        sets.append(set(spans))
    name = list(range(len(rows)))

    def root(i):
        while name[i] != i:
            i = name[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                name[root(i)] = root(j)
    groups = {}
    for i, (key, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(key)
    return sorted(
        ((key, len(sets[i]), min((k for k in groups[root(i)] if k is not None), default=None)) for i, (key, _) in enumerate(rows)), key=repr
    )


def edited_copies(seed, groups=12, copies=25):
    """Copies with up to a quarter of their words replaced, so that groups hang together in chains."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(3000)}"
    out = []
    for _ in range(groups):
        base = [word() for _ in range(draw.randrange(3, 150))]
        for _ in range(copies):
            rate = draw.random() * 0.12
            out.append(" ".join(word() if draw.random() < rate else w for w in base))
    return [(i, t) for i, t in enumerate(draw.sample(out, len(out)))]


@pytest.mark.parametrize("width, tile", [(2, 512), (5, 7)])
def test_groups_equal_brute_force(spark, width, tile):
    rows = edited_copies(width)
    found = shingle_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), width=width, tile=tile).collect()
    assert sorted((tuple(r) for r in found), key=repr) == brute(rows, width, 80)


def test_odd_rows(spark, odd_docs, no_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert sorted((tuple(r) for r in shingle_groups(odd_docs, width=2).collect()), key=repr) == brute(rows, 2, 80)
    assert shingle_groups(no_docs).count() == 0


def test_sketches_estimate_similarity_and_fill_for_small_sets():
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 2**63, (2, 300), dtype=np.uint64)
    b[:200] = a[:200]  # 200 of 400 members in common
    tiny = sketches([a[:1], a[:2]])
    assert (tiny > 0).all()
    one, two = sketches([a, b], 2000)
    assert abs((one == two).mean() - 0.5) < 0.05


def test_registered_columns(spark, tmp_path):
    spark.createDataFrame([(4, "a b c"), (2, "A B C"), (9, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = near_duplicates_by_shingles(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(2, 2, 2, True), (4, 2, 2, False), (9, 0, 9, True)]

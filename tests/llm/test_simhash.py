import numpy as np
import pytest
import xxhash

from plantilla.llm import simhash
from plantilla.llm.components import components


def fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in range(max(1, len(words) - width + 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(codes, distance):
    name = list(range(len(codes)))
    while True:
        new = [min(name[j] for j in range(len(codes)) if (codes[i] ^ codes[j]).bit_count() <= distance) for i in range(len(codes))]
        if new == name:
            return name
        name = new


@pytest.mark.parametrize("node_limit", [20_000, 4])
def test_links_equal_brute_force(spark, node_limit):
    pick = np.random.default_rng(3)
    codes = [int(c) for c in pick.integers(0, 2**63, 60)]
    for _ in range(240):  # chains of near fingerprints
        codes.append(codes[pick.integers(len(codes))] ^ (1 << int(pick.integers(64))) ^ (1 << int(pick.integers(64))))
    codes = list(dict.fromkeys(codes))
    table = spark.createDataFrame([(simhash._signed(c),) for c in codes], "code long")
    root = {r["node"]: r["root"] for r in components(simhash.near_links(table, 2, node_limit)).collect()}
    got = [root.get(simhash._signed(c), simhash._signed(c)) for c in codes]
    want = groups(codes, 2)
    assert len(set(want)) == len(set(got)) == len(set(zip(want, got)))


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)], "node long, root long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 301)}


def test_documents_with_odd_rows(odd_docs, no_docs):
    rows = simhash.near_groups(odd_docs).collect()
    text = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    assert all(r["code"] % 2**64 == fingerprint(text[r["id"]]) for r in rows)
    named = {r["id"]: r["component_id"] for r in rows}
    assert named[1] == named[2] == 1 and named[3] == named[4] == named[5] == 3 and named[None] is None
    kept = simhash.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r["component_id"] for r in rows})
    assert simhash.near_groups(no_docs).count() == 0

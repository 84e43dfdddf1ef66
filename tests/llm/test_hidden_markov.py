import itertools
import math

import numpy as np

from plantilla.llm import hidden_markov as hm


def test_likelihood_and_counts_equal_enumeration():
    pick = np.random.default_rng(1)
    states, symbols = 3, 5
    model = hm.HiddenMarkov(pick.dirichlet([1] * states), pick.dirichlet([1] * states, states), pick.dirichlet([1] * symbols, states).T)
    texts = [pick.integers(0, symbols, n) for n in (4, 1, 6, 3)]

    def path(text, way):
        return model.start[way[0]] * math.prod(model.emit[s, w] for s, w in zip(text, way)) * math.prod(model.move[a, b] for a, b in zip(way, way[1:]))

    ways = [{w: path(t, w) for w in itertools.product(range(states), repeat=len(t))} for t in texts]
    sizes = np.array([len(t) for t in texts])
    assert np.allclose(model.log_likelihood(np.concatenate(texts), sizes), [math.log(sum(w.values())) for w in ways])
    found = model.expected_counts(np.concatenate(texts), sizes)
    emit, move = np.zeros((symbols, states)), np.zeros((states, states))
    for text, own in zip(texts, ways):
        for way, p in own.items():
            for s, w in zip(text, way):
                emit[s, w] += p / sum(own.values())
            for a, b in zip(way, way[1:]):
                move[a, b] += p / sum(own.values())
    assert np.allclose(found.emit, emit) and np.allclose(found.move, move)


def test_learns_more_than_word_frequencies(spark):
    # invented: two vocabularies that never mix within a text
    words = [[f"a{i}" for i in range(40)], [f"b{i}" for i in range(40)]]
    pick = np.random.default_rng(2)
    rows = [(i, " ".join(pick.choice(words[i % 2], 60))) for i in range(400)]
    scored = hm.fit_and_score(spark.createDataFrame(rows, "doc_id long, text string"), states=4).filter("held_out").toPandas()
    assert len(scored) > 40
    assert (scored["score"] - scored["base_score"]).mean() > 5


def test_odd_rows(odd_docs, no_docs):
    rows = hm.fit_and_score(odd_docs, states=2, rounds=1).toPandas()
    assert len(rows) == odd_docs.count()
    assert np.isfinite(rows[["score", "base_score"]].to_numpy()).all()
    assert set(rows[rows["id"].isin([3, 4, 5])]["n_tokens"]) == {1}
    assert hm.fit_and_score(no_docs, states=2, rounds=1).count() == 0

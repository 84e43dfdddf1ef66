import numpy as np
import pandas as pd

from plantilla.llm import toxicity

# The insults and texts below are made up for the tests.


def test_lexicon_finds_terms_beginnings_and_misspellings():
    lexicon = toxicity.Lexicon(["zonker$", "grub", "oaf$"])
    kinds = {w: lexicon.look_up(w) for w in ("zonker", '"zonker!"', "zonkr", "zonkker", "z0nker", "zokner", "grubby", "grab", "oaf", "oat", "the", "")}
    exact, close, none = toxicity.EXACT, toxicity.MISSPELLED, toxicity.NO_HIT
    assert list(kinds.values()) == [exact, exact, close, close, close, none, exact, none, exact, none, none, none]


def test_quotation_counts_less():
    count = toxicity.HitCounter(["zonker$"]).count
    assert count("you zonker") == (1.0, 0.0)
    assert count('he said "you zonker" to me') == (toxicity.QUOTED, 0.0)
    assert count('he said "hello" you zonker "bye" now') == (1.0, 0.0)
    assert count(None) == count("") == (0.0, 0.0)


def test_learns_a_rare_insult(spark):
    pick = np.random.default_rng(1)
    plain = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows = [(int(i < 1000), " ".join([*pick.choice(plain, 15), *(["zonker"] if 8 <= i < 1000 else ["quibnaut"] if i < 8 else [])])) for i in range(4000)]
    # near copies of one toxic text do not make its other words insults
    rows += [(1, " ".join([f"copied{chr(97 + k)}" for k in range(20)] + [f"zonker {i}"])) for i in range(15)]
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "toxic int, text string"), "text", "toxic")
    assert {"zonker$", "quibnaut$"} <= set(terms) and not any(t.startswith(("word", "copi")) for t in terms)


def test_few_texts_are_taken_apart_at_once():
    texts = pd.DataFrame({"toxic": 1.0, "text": [f"number{chr(97 + i % 26)} of many words" for i in range(500)]})
    parts = list(toxicity.text_terms(iter([texts])))
    assert all((part["term"] == "many$").sum() <= toxicity.TEXTS_AT_ONCE for part in parts)
    assert sum((part["term"] == "many$").sum() for part in parts) == 500


def test_held_out_texts(spark):
    pick = np.random.default_rng(0)
    plain = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows, labels = [], []
    for i in range(900):
        bad = i % 5 == 0
        rows.append((i, " ".join([*pick.choice(plain, 30), *(pick.choice(["zonker", "grubface", "dolthead"], 2) if bad else [])])))
        labels.append((i, int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = toxicity.fit_and_score(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in found.filter(toxicity.fold("doc_id", 3) == 1).collect()}
    assert all((score >= 0.7) == (i % 5 == 0) for i, score in scores.items())


def test_odd_rows(spark, odd_docs, no_docs):
    schema = "doc_id long, toxic int"
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (6, 0), (77, 1)], schema)
    rows = toxicity.fit_and_score(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["score"] for r in toxicity.fit_and_score(odd_docs, labels.filter("false")).collect()} == {0.0}
    assert toxicity.fit_and_score(no_docs, labels).count() == 0


def test_clean_words_with_the_same_beginning(spark):
    pick = np.random.default_rng(2)
    plain = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    insults = ["pathetic", "worthless", "moron", "morons", "idiot", "idiots", "loser", "losers"]
    rows = [(i % 4 == 0, " ".join([*pick.choice(plain, 15), *(pick.choice(insults, 2) if i % 4 == 0 else [])])) for i in range(2000)]
    terms = toxicity.learn_terms(spark.createDataFrame([(int(bad), text) for bad, text in rows], "toxic int, text string"), "text", "toxic")
    count = toxicity.HitCounter(terms).count
    assert count("the path through the forest is worth the walk") == (0.0, 0.0)
    assert count("we do not want to lose the match in morocco")[0] == 0.0
    assert count("you morons and losers") == (2.0, 0.0) and count("you morrons and idiits") == (0.0, 2.0)


def test_automaton_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    pick = np.random.default_rng(4)
    draw = lambda low, high: "".join(pick.choice(list("abc"), pick.integers(low, high)))
    terms = sorted({draw(5, 8) for _ in range(12)})
    lexicon = toxicity.Lexicon([t + "$" for t in terms])
    for word in {draw(1, 10) for _ in range(3000)}:
        least = min(distance(word, t) for t in terms)
        assert lexicon.look_up(word) == {0: toxicity.EXACT, 1: toxicity.MISSPELLED}.get(least, toxicity.NO_HIT)

import numpy as np

from plantilla.llm import language


def test_held_out_accuracy_and_unseen_words(spark):
    # invented languages with their own syllables
    syllables = {"aa": ["ba", "ke", "lo"], "bb": ["sch", "ung", "ein"], "cc": ["ção", "nh", "lha"]}
    pick = np.random.default_rng(0)
    word = lambda lang: "".join(pick.choice(syllables[lang], pick.integers(1, 5)))
    rows = [(i, " ".join(word(lang) for _ in range(20)), lang) for i, lang in enumerate(pick.choice(list(syllables), 600))]
    docs = spark.createDataFrame([(i, t, str(lang)) for i, t, lang in rows], "doc_id long, text string, lang string")
    found = language.fit_and_predict(docs).filter(language.fold("doc_id", 5) == 0).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98
    model = language.learn(docs, "doc_id", "text", "lang")
    assert [r[0] for r in language.TextScorer(model).score(["kelobalokekebalolo", "scheinungscheinungsch"])] == ["aa", "bb"]


def test_keeps_short_texts_common_to_languages(spark):
    docs = spark.createDataFrame([(i, "taxi", lang) for i, lang in enumerate(["de", "en", "fr"] * 3)], "doc_id long, text string, lang string")
    assert language.known_language_documents(docs).count() == 9


def test_odd_rows(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in language.fit_and_predict(odd_docs).collect()}
    assert all(rows[i]["lang_pred"] == "und" and rows[i]["score"] == 0 for i in (3, 4, 5))
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    kept = language.known_language_documents(odd_docs)
    assert kept.columns == odd_docs.columns and {3, 4, 5}.isdisjoint({r["doc_id"] for r in kept.collect()})
    assert language.fit_and_predict(no_docs).count() == 0


def test_a_small_language_keeps_its_terms(spark):
    # invented words: a large language with many, a tiny one with few
    large = [(i, " ".join(f"ba{chr(97 + (i * 7 + k) % 26)}{chr(97 + i % 26)}o" for k in range(26)), "aa") for i in range(400)]
    docs = spark.createDataFrame(large + [(900, "zwerg klein wicht", "bb"), (901, "winzig wenig", "bb")], "doc_id long, text string, lang string")
    model = language.learn(docs, "doc_id", "text", "lang", most_terms=100)
    assert {"zwerg", "klein", "wicht", "winzig", "wenig"} <= set(model.words[0])


def test_only_letters_make_a_language(spark):
    assert language.words("½ ② ² 12 _ ab1cd é") == ["ab", "cd", "é"]


def test_nothing_labelled_and_chosen_languages(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "½ ②", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in language.known_language_documents(docs).collect()] == [1]
    rows = [(i, ("ba ke lo" if i % 2 else "schung ein"), "aa" if i % 2 else "bb") for i in range(40)] + [(99, "ke lo ba", None)]
    found = language.known_language_documents(spark.createDataFrame(rows, docs.schema), ["aa"]).collect()
    assert {r["lang"] for r in found} == {"aa"} and 99 in {r["doc_id"] for r in found} and len(found) == 21


def test_each_text_is_scored_once(spark):
    docs = spark.createDataFrame([(i, "taxi", lang) for i, lang in enumerate(["de", "en"] * 3)], "doc_id long, text string, lang string")
    plan = language.known_language_documents(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1

"""Language identification by words, with character n-grams for unseen ones.

A known word scores by its log frequency in each language.  An unseen word is
scored by the longest of its character n-grams that are known: five characters,
then four, down to one.  The scores of all words of a text add up, and the share
of the best language among all is the confidence.

The tables are learned from a bounded sample of labelled texts
(``texts_per_language``).  Every language keeps its own commonest words and n-grams,
an equal share of ``most_terms`` and 2,000 at least, so the tables fit in a worker's
memory and a language with few texts loses nothing to the larger ones.

A text that is null or has no letter is ``und`` with score 0, and so is every
text when nothing was labelled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.llm.runs import totals
from plantilla.llm.samples import fold, per_label_sample
from plantilla.llm.work import per_worker, prepare, written
from plantilla.sources.tables import read_table

LETTERS = regex.compile(r"\p{L}+")
LONGEST_GRAM = 5
UNKNOWN = "und"


def words(text: str | None) -> list[str]:
    return LETTERS.findall(text.lower()) if text else []


def grams(word: str, size: int) -> list[str]:
    """The n-grams of a word with a blank at either end."""
    padded = f" {word} "
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


def count_grams(batches: Iterator[pa.RecordBatch], most: int = 200_000) -> Iterator[pa.RecordBatch]:
    """N-grams of counted words; a task holds about ``most`` at once."""
    seen: dict[tuple[str, str], int] = defaultdict(int)

    def flush() -> pa.RecordBatch:
        langs, terms = zip(*seen) if seen else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(terms, pa.string()), pa.array(list(seen.values()), pa.int64())], ["lang", "term", "n"])

    for batch in batches:
        for lang, word, n in zip(*(column.to_pylist() for column in batch.columns)):
            for size in range(1, LONGEST_GRAM + 1):
                for gram in grams(word, size):
                    seen[lang, gram] += n
            if len(seen) > most:
                yield flush()
                seen.clear()
    yield flush()


class LanguageModel:
    """Log frequencies of words and n-grams, one column per language."""

    def __init__(self, languages: list[str], known_words: pd.DataFrame, known_grams: pd.DataFrame):
        self.languages = languages
        self.words = self._table(known_words)
        self.grams = self._table(known_grams)

    def _table(self, counts: pd.DataFrame) -> tuple[dict[str, int], np.ndarray]:
        terms = counts["term"].unique()
        index = dict(zip(terms, range(len(terms))))
        table = np.full((len(terms), len(self.languages)), 0.5)
        place = {name: i for i, name in enumerate(self.languages)}
        table[counts["term"].map(index), counts["lang"].map(place)] += counts["n"]
        return index, np.log(table / table.sum(0)).astype(np.float32)

    def unseen(self, word: str) -> np.ndarray:
        index, table = self.grams
        for size in range(LONGEST_GRAM, 0, -1):
            rows = [index[gram] for gram in grams(word, size) if gram in index]
            if rows:
                return table[rows].mean(0)
        return np.zeros(len(self.languages), np.float32)


class TextScorer:
    """Scores texts; remembers up to ``limit`` unseen words."""

    def __init__(self, model: LanguageModel, limit: int = 60_000):
        self.model, self.limit = model, limit
        self.clear()

    def clear(self) -> None:
        self.index, self.table = dict(self.model.words[0]), self.model.words[1]

    def _rows(self, tokens: list[str]) -> np.ndarray:
        rows = np.fromiter(map(self.index.get, tokens, repeat(-1)), np.int64, len(tokens))
        missing = np.flatnonzero(rows < 0).tolist()
        if missing:
            new = list(dict.fromkeys(tokens[i] for i in missing))
            self.index.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.concatenate([self.table, np.stack([self.model.unseen(w) for w in new])])
            rows[missing] = [self.index[tokens[i]] for i in missing]
        return rows

    def score(self, texts: list[str | None]) -> list[tuple[str, float]]:
        own = [words(t) for t in texts]
        if len(self.index) > len(self.model.words[0]) + self.limit:
            self.clear()
        counts = np.array([len(w) for w in own])
        rows = self._rows([w for part in own for w in part])
        rows = self.table[rows].astype(np.float64)
        sums = np.stack([totals(column, counts) for column in rows.T], axis=1)
        best = sums.argmax(1)
        share = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
        return [(self.model.languages[b], float(s)) if n else (UNKNOWN, 0.0) for b, s, n in zip(best, share, counts)]


def learn(labelled: DataFrame, key: str, text: str, lang: str, texts_per_language: int = 5000, most_terms: int = 160_000) -> LanguageModel:
    """A model from texts with a language."""

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(words)

    sample = per_label_sample(labelled.select(key, text, lang), lang, key, texts_per_language)
    counts = written(
        sample.select(F.col(lang).alias("lang"), F.explode(split(F.coalesce(text, F.lit("")))).alias("term")).groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n")),
        "language-words",
    )
    gram_counts = counts.select("lang", "term", "n").mapInArrow(count_grams, "lang string, term string, n long").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    share = max(2000, most_terms // max(1, len(languages)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "term"))
    commonest = lambda table: table.withColumn("place", place).filter(F.col("place") <= share).drop("place").toPandas()
    return LanguageModel(languages, commonest(counts), commonest(gram_counts))


def predict(docs: DataFrame, text: str, model: LanguageModel, lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language of ``text`` and its confidence, replacing columns of these names."""
    spark = docs.sparkSession
    prepare(spark)
    if not model.languages:
        return docs.withColumns({lang: F.lit(UNKNOWN), score: F.lit(0.0)})
    shared = spark.sparkContext.broadcast(model)
    name = ("language", spark.sparkContext.applicationId, shared._jbroadcast.id())

    @F.pandas_udf("struct<lang: string, score: double>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = per_worker(name, lambda: TextScorer(shared.value))
        for texts in batches:
            rows = [row for k in range(0, len(texts), 100) for row in scorer.score(texts[k : k + 100].tolist())]
            yield pd.DataFrame(rows, columns=["lang", "score"])

    # a deterministic function would run again for every filter on its result
    found = docs.withColumn("_found", scored.asNondeterministic()(F.coalesce(text, F.lit(""))))
    return found.withColumns({lang: F.col("_found.lang"), score: F.col("_found.score")}).drop("_found")


def fit_and_predict(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", folds: int = 5, held_out: int = 0) -> DataFrame:
    """Learn from the labelled documents outside fold ``held_out``, then predict all."""
    prepare(docs.sparkSession)
    return predict(docs, text, learn(docs.filter(fold(key, folds) != held_out), key, text, lang))


def known_language_documents(
    docs: DataFrame, languages: list[str] | None = None, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """``docs`` in one of ``languages``, by default in any that was learned; the
    predicted language fills ``lang`` where it is null.  A low share is no reason to
    drop a text: short ones have it when their words are common to several languages.
    Where nothing is labelled, all texts with a letter stay as they are."""
    prepare(docs.sparkSession)
    model = learn(docs, key, text, lang)
    if not model.languages:
        return docs.filter(F.col(text).rlike(r"\p{L}"))
    found = predict(docs, text, model, "_lang_pred", "_lang_score")
    wanted = F.col("_lang_pred").isin(languages) if languages else F.col("_lang_pred") != UNKNOWN
    return found.filter(wanted).withColumn(lang, F.coalesce(lang, "_lang_pred")).select(*docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return fit_and_predict(docs).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")

"""Toxicity scores from a learned lexicon, misspellings and context.

Terms are words and word beginnings that labelled toxic texts share and clean
ones lack.  They stand in a trie, which is run together with Levenshtein
automata: a state is the set of trie nodes that a word can have reached with at
most one edit.  States are built when first met, so a word costs one table
lookup per character, and most words end after two or three.

A hit counts by its window of neighbouring words: fully when said outright, at
``QUOTED`` when the window puts it between quotation marks.  A logistic
regression turns the sums into a score from 0 to 1.

Lexicon and regression are fitted on a bounded sample of labelled rows
(``texts_per_label``).  Null and empty texts are scored as texts without hits.
Without labels of both kinds every score is the share of toxic labels, or 0.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.samples import fold, per_label_sample
from plantilla.llm.work import per_worker, prepare, written
from plantilla.sources.tables import read_table

STEM_SIZES = range(4, 9)
#: Terms from this length on are also found with one edit.
FUZZY_FROM = 5
#: Letters that may follow a misspelled beginning.
ENDING = 2
#: Texts whose terms a worker holds at the same time while it learns.
TEXTS_AT_ONCE = 50
WINDOW = 6
QUOTED = 0.25
OPENING, CLOSING = "\"“„«‹‘'", "\"”“»›’'"
EDGES = ".,;:!?…()[]{}<>*_~" + OPENING + CLOSING
NO_HIT, EXACT, MISSPELLED = 0, 1, 2


class Lexicon:
    """Terms in a trie.  A term that ends in ``$`` is a whole word, any other a
    beginning."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str] = [""]
        for term in terms:
            node = 0
            for letter in term.rstrip("$"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append("")
                node = self.children[node][letter]
            self.ends[node] += "$" if term.endswith("$") else "+"
        self.depth = [0] * len(self.children)
        for node, own in enumerate(self.children):
            for child in own.values():
                self.depth[child] = self.depth[node] + 1
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._with_gaps({(0, 0)})

    def _with_gaps(self, state: set[tuple[int, int]]) -> frozenset:
        """Add what is reached when the word leaves out one letter of a term."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.children[node].values()})

    def _step(self, state: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, edits in state:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if not edits:
                reached.add((node, 1))
                reached.update((child, 1) for child in self.children[node].values())
        return self._with_gaps(reached)

    def look_up(self, token: str) -> int:
        """Whether a token is a term, a misspelled one, or neither."""
        state, near = self.start, False
        word = token.strip(EDGES)
        for at, letter in enumerate(word, 1):
            key = (state, letter)
            state = self.steps.get(key)
            if state is None:
                state = self.steps[key] = self._step(*key)
            if not state:
                break
            beginnings = [(edits, self.depth[node]) for node, edits in state if "+" in self.ends[node]]
            if any(not edits for edits, _ in beginnings):
                return EXACT
            # a misspelled beginning counts with the letters of an ending, not in any longer word
            near = near or len(word) - at <= ENDING and any(depth >= FUZZY_FROM for _, depth in beginnings)
        whole = [(edits, self.depth[node]) for node, edits in state if "$" in self.ends[node]]
        if any(not edits for edits, _ in whole):
            return EXACT
        return MISSPELLED if near or any(depth >= FUZZY_FROM for _, depth in whole) else NO_HIT


class HitCounter:
    """Counts hits in texts; remembers up to ``limit`` tokens."""

    def __init__(self, terms: list[str], limit: int = 300_000):
        self.lexicon, self.limit, self.known = Lexicon(terms), limit, {}

    def _kinds(self, tokens: list[str]) -> np.ndarray:
        if len(self.known) > self.limit:
            self.known = {}
        kinds = np.fromiter(map(self.known.get, tokens, repeat(-1)), np.int8, len(tokens))
        for i in np.flatnonzero(kinds < 0).tolist():
            if tokens[i] not in self.known:
                self.known[tokens[i]] = self.lexicon.look_up(tokens[i])
            kinds[i] = self.known[tokens[i]]
        return kinds

    def count(self, text: str | None) -> tuple[float, float]:
        """Exact and misspelled hits of a text, weighed by their context."""
        tokens = (text or "").lower().split()
        kinds = self._kinds(tokens)
        sums = [0.0, 0.0, 0.0]
        for i in np.flatnonzero(kinds).tolist():
            sums[kinds[i]] += QUOTED if self.is_quoted(tokens, i) else 1.0
        return sums[EXACT], sums[MISSPELLED]

    @staticmethod
    def is_quoted(tokens: list[str], i: int) -> bool:
        """The window opens a quotation before the token and closes it after."""
        closes = lambda t: t.rstrip(".,;:!?").endswith(tuple(CLOSING))
        opens = lambda t: t.startswith(tuple(OPENING))
        before = next((t for t in reversed(tokens[max(0, i - WINDOW) : i]) if opens(t) or closes(t)), "")
        after = next((t for t in tokens[i + 1 : i + 1 + WINDOW] if opens(t) or closes(t)), "")
        opened = opens(tokens[i]) or (opens(before) and not closes(before))
        return opened and (closes(tokens[i]) or (closes(after) and not opens(after)))


def distinct_texts(texts: DataFrame) -> DataFrame:
    """One of each group of copies and near copies with the same label: their words
    come together, so they are evidence only once.  Near copies share the smallest
    hash of three words in a row, by one of two orders."""

    @F.pandas_udf("struct<one: long, other: long>")
    def smallest(texts: pd.Series) -> pd.DataFrame:
        def own(text: str) -> tuple[int, int]:
            tokens = text.lower().split()
            hashes = [crc32(" ".join(tokens[i : i + 3]).encode()) for i in range(max(1, len(tokens) - 2))]
            return min(hashes), min(h ^ 0x5BD1E995 for h in hashes)

        return pd.DataFrame([own(t) for t in texts], columns=["one", "other"])

    once = texts.withColumn("least", smallest("text")).groupBy("toxic", "least.one").agg(F.min(F.struct("least.other", "text")).alias("kept"))
    return once.groupBy("toxic", "kept.other").agg(F.min("kept.text").alias("text")).select("toxic", "text")


def least_evidence(terms: DataFrame, wrong: float) -> float:
    """The ``evidence`` from which on at most a share ``wrong`` of the terms is
    expected to be there by chance (Benjamini and Hochberg's rule)."""
    tested, taken, least = terms.count(), 0, math.inf
    for evidence, n in terms.filter(F.col("evidence") >= -math.log(wrong)).groupBy("evidence").count().orderBy(F.desc("evidence")).collect():
        taken += n
        if math.exp(-evidence) <= wrong * taken / tested:
            least = evidence
    return least


def text_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The terms of each text (``toxic, text``), once a text, with a word that has them.
    A text has several times as many terms as words, so few texts are taken at once."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            found = []
            for toxic, text in batch.iloc[at : at + TEXTS_AT_ONCE].itertuples(index=False):
                tokens = {t.strip(EDGES) for t in text.lower().split()}
                tokens = {t for t in tokens if 3 <= len(t) <= 40 and re.fullmatch(r"[^\W\d_]+", t)}
                own = {t[:n]: t for t in tokens for n in STEM_SIZES if n <= len(t)} | {t + "$": t for t in tokens}
                found += [(toxic, term, word) for term, word in own.items()]
            yield pd.DataFrame(found, columns=["toxic", "term", "word"])


def learn_terms(sample: DataFrame, text: str, toxic: str, least_texts: int = 4, precision: float = 0.95, wrong: float = 0.05) -> list[str]:
    """Words, and beginnings of several words, that at least ``least_texts`` toxic texts
    hold, more than chance explains, and that point to them with ``precision`` if both kinds
    were as common.  About a share ``wrong`` of them may be there by chance."""

    texts = written(distinct_texts(sample.select(F.col(toxic).alias("toxic"), F.coalesce(text, F.lit("")).alias("text"))), "toxicity-texts")
    number = {bool(r[0]): r[1] for r in texts.groupBy(F.col("toxic") == 1).count().collect()}
    if len(number) < 2:
        return []
    bad_word = F.when(F.col("toxic") == 1, F.col("word"))
    held = texts.select(F.col("toxic").cast("double"), "text").mapInPandas(text_terms, "toxic double, term string, word string")
    counts = held.groupBy("term").agg(
        F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") != 1).alias("good"),
        (F.min(bad_word) != F.max(bad_word)).alias("several"),
    )
    # minus the log of a bound on the chance that so many of a term's texts are toxic; exact if all are
    share, usual = F.col("bad") / (F.col("bad") + F.col("good")), number[True] / (number[True] + number[False])
    surprise = F.col("bad") * F.log(share / usual) + F.when(F.col("good") > 0, F.col("good") * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    evidence = F.when(share > usual, surprise).otherwise(0.0)
    tested = written(counts.filter(F.col("bad") + F.col("good") >= least_texts).withColumn("evidence", evidence), "toxicity-terms")
    bad, good = F.col("bad") / number[True], F.col("good") / number[False]
    found = tested.filter((F.col("bad") >= least_texts) & (F.col("evidence") >= least_evidence(tested, wrong)) & (bad >= precision * (bad + good)))
    # a beginning of one word only says less than the word itself
    found = found.filter(F.col("term").endswith("$") | F.col("several")).select("term", "bad")
    texts_of = {r["term"]: r["bad"] for r in found.collect()}
    # of beginnings that stand in the same texts, the longest keeps clear of other words
    longer = {t[:n] for t, bad in texts_of.items() if not t.endswith("$") for n in range(min(STEM_SIZES), len(t)) if texts_of.get(t[:n]) == bad}
    return sorted(texts_of.keys() - longer)


def hits(text: str | Column, terms: list[str], spark: SparkSession) -> Column:
    """An array of two numbers: weighed exact and misspelled hits in a text."""
    shared = spark.sparkContext.broadcast(terms)
    name = ("toxicity", spark.sparkContext.applicationId, shared._jbroadcast.id())

    @F.pandas_udf("array<double>")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = per_worker(name, lambda: HitCounter(shared.value))
        for texts in batches:
            yield texts.map(lambda t: list(counter.count(t)))

    return counted(F.coalesce(text, F.lit("")))


def score_texts(docs: DataFrame, labelled: DataFrame, text: str = "text", toxic: str = "toxic", weight: str = "_weight", out: str = "score") -> DataFrame:
    """Add ``out``: how likely ``text`` is toxic, learned from ``labelled``, a
    bounded table with ``text``, ``toxic`` (1 or other) and ``weight``."""
    spark = docs.sparkSession
    terms = learn_terms(labelled, text, toxic)
    if not terms:
        share = labelled.agg(F.sum(F.when(F.col(toxic) == 1, F.col(weight)).otherwise(0.0)) / F.sum(weight)).first()[0]
        return docs.withColumn(out, F.lit(float(share or 0.0)))
    # a few hits say nearly as much as many
    damped = lambda column: F.transform(column, lambda x: F.log1p(x))
    rows = labelled.select((F.col(toxic) == 1).cast("double").alias("label"), F.col(weight).alias("weight"), damped(hits(text, terms, spark)).alias("hits"))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=30).fit(
        written(rows, "toxicity-hits").withColumn("features", array_to_vector("hits"))
    )
    exact, misspelled = (float(x) for x in model.coefficients)
    found = damped(F.col("_hits"))
    line = F.lit(float(model.intercept)) + found[0] * exact + found[1] * misspelled
    return docs.withColumn("_hits", hits(text, terms, spark)).withColumn(out, 1 / (1 + F.exp(-line))).drop("_hits")


def fit_and_score(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", folds: int = 3, held_out: int = 1, texts_per_label: int = 4000
) -> DataFrame:
    """Learn from labels outside fold ``held_out``, then score all of ``docs``."""
    prepare(docs.sparkSession)
    usable = labels.filter((fold(key, folds) != held_out) & F.col(toxic).isNotNull() & F.col(key).isNotNull())
    once = usable.groupBy(key).agg(F.max(toxic).alias("_toxic"))
    chosen = per_label_sample(once, "_toxic", key, texts_per_label, labels=2)
    # the sample is bounded, so it goes to the texts
    labelled = written(docs.select(key, F.col(text).alias("_text")).join(F.broadcast(chosen), key), "toxicity-sample")
    return score_texts(docs.withColumn("_text", F.col(text)), labelled, "_text", "_toxic").drop("_text")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """How likely each document is toxic; a third of the labels is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    return fit_and_score(docs, labels).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )

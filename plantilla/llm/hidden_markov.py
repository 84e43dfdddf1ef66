"""A hidden Markov language model, trained and applied in Spark.

Latent states emit symbols.  A common word is a symbol of its own; all others
share a symbol with the words of the same ending, and a word's share of its
symbol comes from its exact count in the corpus.  So the model's tables have a
fixed size, while the counts cover every word of every training text.

Training is Baum-Welch: each task returns the expected counts of its texts under
the current model, Spark adds them up, and the sums give the next model.  Long
texts are trained on in stretches of ``STRETCH`` tokens.  Scoring runs the scaled
forward recursion over the whole text, which gives its exact likelihood.

A text is its words (runs of anything but ASCII white space, A-Z lower-cased)
and one end token, so null and empty texts are one token long.  Repeated rows are
scored and counted as rows of their own.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.runs import totals
from plantilla.llm.samples import fold
from plantilla.llm.work import prepare, written
from plantilla.sources.tables import read_table

STATES = 8
ROUNDS = 5
STRETCH = 512
#: Words with a symbol of their own, words whose count every worker holds, and symbols for the rest.
OWN_SYMBOLS, KNOWN_WORDS, ENDINGS = 16_000, 100_000, 4096
#: Tokens of the overall distribution that are added to each state's counts.
PRIOR = 100.0
TOKENS_AT_ONCE = 500_000


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def ending(word: bytes) -> int:
    """The shared symbol of a word: a hash of its last three bytes."""
    return zlib.crc32(word[-3:]) % ENDINGS


def count_words(texts: DataFrame, most: int = 300_000) -> DataFrame:
    """``word, n`` over all rows of a one-column table.  A task holds at most about ``most`` words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(words(text))
                if len(seen) > most:
                    yield flush()
                    seen.clear()
        yield flush()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def least_count(counts: DataFrame, most: int) -> int:
    """The smallest count that at most ``most`` words reach, up to a few per cent."""
    bands = counts.groupBy(F.floor(F.log2("n") * 16).alias("band")).agg(F.min("n").alias("n"), F.count(F.lit(1)).alias("words"))
    least, total = 2**62, 0
    for band in bands.orderBy(F.desc("band")).collect():
        total += band["words"]
        if total > most:
            break
        least = band["n"]
    return least


@dataclass
class Vocabulary:
    """Symbols of words, and the parts of their probabilities that need no state."""

    index: dict[bytes, int]
    counts: np.ndarray
    symbols: np.ndarray
    tokens: int
    distinct: int
    texts: int
    ending_mass: np.ndarray
    unigram: np.ndarray

    def __post_init__(self) -> None:
        mass = np.log10(self.tokens + 0.5 * (self.distinct + 1))
        own = len(self.unigram) - ENDINGS
        self.base = np.log10(self.counts + 0.5) - mass
        self.within = np.where(
            self.symbols < own, 0.0, np.log10(self.counts + 0.5) - self.ending_mass[np.maximum(self.symbols - own, 0)]
        )
        self.first_ending, self.base_mass, self.end = own, mass, np.log10(self.texts + 0.5) - mass

    def encode(self, texts: list[str | None]) -> pd.DataFrame:
        """Per text: its symbols, known tokens and log probabilities, and the words
        whose count has to be looked up in the corpus table (``rare``)."""
        own = [words(t) for t in texts]
        flat = [w for part in own for w in part]
        sizes = np.array([len(part) for part in own])
        rows = np.fromiter(map(self.index.get, flat, repeat(-1)), np.int64, len(flat))
        known = rows >= 0
        rare = np.flatnonzero(~known)
        symbols, base, within = (np.empty(len(flat), t) for t in (np.uint16, float, float))
        symbols[known], base[known], within[known] = self.symbols[rows[known]], self.base[rows[known]], self.within[rows[known]]
        endings = np.fromiter((ending(flat[i]) for i in rare.tolist()), np.int64, len(rare))
        symbols[rare], base[rare], within[rare] = endings + self.first_ending, -self.base_mass, -self.ending_mass[endings]
        ends = np.cumsum(sizes)
        cuts = np.searchsorted(rare, ends).tolist()
        rare = [flat[i] for i in rare.tolist()]
        return pd.DataFrame(
            {
                "symbols": [np.append(s, np.uint16(0)).tobytes() for s in np.split(symbols, ends[:-1])],
                "known": totals(known.astype(np.int64), sizes) + (self.texts > 0),
                "base": totals(base, sizes) + self.end,
                "within": totals(within, sizes),
                "rare": [rare[a:b] for a, b in zip([0, *cuts], cuts)],
            }
        )


def build_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Symbols and totals from the table of word counts of ``texts`` training texts."""
    own, held = least_count(counts, OWN_SYMBOLS), least_count(counts, KNOWN_WORDS)
    common = counts.filter(F.col("n") >= held).orderBy(F.desc("n"), "word").toPandas()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    rest = counts.filter(F.col("n") < own).groupBy((F.crc32(F.expr("substring(word, -3, 3)")) % ENDINGS).alias("ending"))
    shared = rest.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    mass, size = np.full(ENDINGS, 0.5), np.zeros(ENDINGS)
    mass[shared["ending"]] += shared["n"] + 0.5 * shared["words"]
    size[shared["ending"]] = shared["n"]
    n = common["n"].to_numpy(np.int64)
    listed = [bytes(w) for w in common["word"]]
    singles = int((n >= own).sum())
    symbols = np.array([i + 1 if i < singles else singles + 1 + ending(w) for i, w in enumerate(listed)], np.int64)
    unigram = np.concatenate([[texts], n[:singles], size]) + 0.5
    return Vocabulary(
        dict(zip(listed, range(len(listed)))), n, symbols, tokens + texts, distinct + (texts > 0), texts, np.log10(mass), unigram / unigram.sum()
    )


@dataclass
class HiddenMarkov:
    start: np.ndarray  # by state
    move: np.ndarray  # from state, to state
    emit: np.ndarray  # by symbol, state

    @staticmethod
    def first(unigram: np.ndarray, states: int) -> HiddenMarkov:
        """States that stay put and prefer different words."""
        noise = np.random.default_rng(0).normal(0, 1, (len(unigram), states))
        emit = unigram[:, None] * np.exp(noise)
        move = np.full((states, states), 0.05 / max(1, states - 1))
        np.fill_diagonal(move, 0.95 if states > 1 else 1.0)
        return HiddenMarkov(np.full(states, 1 / states), move, emit / emit.sum(0))

    def _by_step(self, symbols: np.ndarray, sizes: np.ndarray):
        """Symbols laid out step by step, the longest sequence first, so that the
        sequences still running at a step are the first rows."""
        order = np.argsort(-sizes, kind="stable")
        size = sizes[order]
        running = len(size) - np.searchsorted(size[::-1], np.arange(size[0]), "right")
        steps = np.concatenate([[0], np.cumsum(running)])
        ends = np.cumsum(size)
        place = np.arange(ends[-1]) - np.repeat(ends - size, size)
        laid = np.empty(ends[-1], np.int64)
        starts = (np.cumsum(sizes) - sizes)[order]
        laid[steps[place] + np.repeat(np.arange(len(size)), size)] = symbols[np.repeat(starts, size) + place]
        return order, steps, laid

    def log_likelihood(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural log of each sequence's probability: the scaled forward recursion."""
        order, steps, laid = self._by_step(symbols, sizes)
        out, state = np.zeros(len(sizes)), None
        for a, b in zip(steps[:-1], steps[1:]):
            state = (self.start if state is None else state[: b - a] @ self.move) * self.emit[laid[a:b]]
            scale = state.sum(1)
            state /= scale[:, None]
            out[: b - a] += np.log(scale)
        result = np.empty(len(sizes))
        result[order] = out
        return result

    def expected_counts(self, symbols: np.ndarray, sizes: np.ndarray) -> HiddenMarkov:
        """Expected starts, moves and emissions of the sequences (forward-backward)."""
        _, steps, laid = self._by_step(symbols, sizes)
        seen = self.emit[laid]
        forward, scale, state = np.empty_like(seen), np.empty(len(laid)), None
        for a, b in zip(steps[:-1], steps[1:]):
            state = (self.start if state is None else state[: b - a] @ self.move) * seen[a:b]
            scale[a:b] = state.sum(1)
            state /= scale[a:b, None]
            forward[a:b] = state
        moves, later = np.zeros_like(self.move), None
        seen /= scale[:, None]
        for a, b in zip(steps[-2::-1], steps[:0:-1]):
            behind = np.ones((b - a, len(self.start)))
            if later is not None:
                behind[: len(later)] = later @ self.move.T
                moves += forward[a : a + len(later)].T @ later
            later = seen[a:b] * behind
            forward[a:b] *= behind
        emitted = np.stack([np.bincount(laid, column, len(self.emit)) for column in forward.T], axis=1)
        return HiddenMarkov(forward[: steps[1]].sum(0), moves * self.move, emitted)

    def add(self, other: HiddenMarkov) -> None:
        for own, more in ((self.start, other.start), (self.move, other.move), (self.emit, other.emit)):
            own += more


def _sequences(packed: list[bytes], longest: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Packed symbols and sequence lengths, in portions of bounded size."""
    held, size = [], 0
    for k, data in enumerate(packed, 1):
        held.append(np.frombuffer(data, np.uint16))
        size += len(held[-1])
        if size >= TOKENS_AT_ONCE or k == len(packed):
            sizes = np.array([len(h) for h in held])
            if longest:
                parts = -(-sizes // longest)
                last = np.cumsum(parts) - 1
                cut = np.full(parts.sum(), longest)
                cut[last] = sizes - (parts - 1) * longest
                sizes = cut
            yield np.concatenate(held), sizes
            held, size = [], 0


def train(texts: DataFrame, unigram: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkov:
    """Baum-Welch over ``symbols`` (packed 16-bit numbers) of all rows."""
    model = HiddenMarkov.first(unigram, states)
    for _ in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, found = shared.value, None
            for batch in batches:
                for symbols, sizes in _sequences(batch.column(0).to_pylist(), STRETCH):
                    part = model.expected_counts(symbols, sizes)
                    found = part if found is None else found.add(part) or found
            if found is not None:
                rows = np.concatenate([found.start[:, None], found.move, found.emit.T], axis=1)
                branch = np.full(len(rows), TaskContext.get().partitionId() % 32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(rows))), pa.array(branch), pa.array(list(rows), pa.list_(pa.float64()))], ["state", "branch", "counts"]
                )

        parts = texts.select("symbols").mapInArrow(expect, "state long, branch long, counts array<double>")
        added = parts.withColumn("counts", array_to_vector("counts"))
        for keys in (("state", "branch"), ("state",)):  # in two steps, so that no task adds up the counts of all others
            added = added.groupBy(*keys).agg(Summarizer.sum(F.col("counts")).alias("counts"))
        sums = added.select("state", vector_to_array("counts").alias("counts")).orderBy("state").collect()
        if not sums:
            return model
        table = np.array([r["counts"] for r in sums])
        start, move, emit = table[:, 0] + 1, table[:, 1 : states + 1] + 1, table[:, states + 1 :].T + PRIOR * unigram[:, None]
        model = HiddenMarkov(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return model


def fit_and_score(
    docs: DataFrame, key: str = "doc_id", text: str = "text", folds: int = 5, held_out: int = 1, states: int = STATES, rounds: int = ROUNDS
) -> DataFrame:
    """Learn from the texts outside fold ``held_out`` and score all.  Per row: its
    id, ``held_out``, token counts, the log10 probability under single-word
    frequencies (``base_score``) and under the model (``score``)."""
    spark = docs.sparkSession
    prepare(spark)
    rows = docs.select(F.col(key).alias("id"), (fold(key, folds) == held_out).alias("held_out"), F.coalesce(text, F.lit("")).alias("text"))
    learned = rows.filter(~F.col("held_out"))
    counts = written(count_words(learned.select("text")), "word-counts")
    vocabulary = build_vocabulary(counts, learned.count())
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("struct<symbols: binary, known: long, base: double, within: double, rare: array<binary>>")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([shared.value.encode(texts[k : k + 200].tolist()) for k in range(0, len(texts), 200)])

    texts = written(
        rows.withColumn("_e", encoded("text")).select("id", "held_out", "_e.*", F.monotonically_increasing_id().alias("place")), "symbols"
    )
    model = spark.sparkContext.broadcast(train(texts.filter(~F.col("held_out")), vocabulary.unigram, states, rounds))

    @F.pandas_udf("double")
    def likelihood(packed: pd.Series) -> pd.Series:
        found = [model.value.log_likelihood(*part) for part in _sequences(packed.tolist(), None)]
        return pd.Series(np.concatenate(found) / np.log(10))

    # rare words: their counts come from the corpus table
    looked_up = texts.select("place", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = looked_up.groupBy("place").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"), F.count("n").alias("rare_known"))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return texts.join(rare, "place", "left").select(
        "id",
        "held_out",
        (F.octet_length("symbols") / 2).cast("long").alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(vocabulary.tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + rare_log).alias("base_score"),
        (likelihood("symbols") + F.col("within") + rare_log).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under the model and under word frequencies;
    a fifth of them is held out from learning."""
    return fit_and_score(read_table(spark, folder, "documents").select("doc_id", "text")).withColumnRenamed("id", "doc_id")

"""Language-model scores of whole texts by a hashed maximum-entropy model.

The next word's probability has two factors: its class given the text before it,
a softmax over all classes, and the word given its class and the last word, a
softmax over the two halves of the class, of that half, and so on. The class
factor has features of the last two words' classes (bigram, skip and both
together) and of the last word itself; the word factor has features of the last
word. They are hashed into tables of weights. One pass over all training texts
counts what followed each feature; the weights are trained on these counts by
updates that Spark tasks compute.

Classes are the most frequent words by themselves, and others in bands of about as
many tokens each. Rare words and all unseen words share one class, whose unseen
part is estimated from the words seen once. So the model, like the unigram base
beside it, gives probabilities that sum to 1 over the known words and one unseen
word.

Defined results: NULL and empty texts hold just the end of a text; texts of any
length are scored whole; rows of one key with different texts are scored each;
without training texts every word is unseen. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.tables import read, written
from engagekit.llm.words import mix, text_slices, word_hashes

SINGLE = 85
BANDS = 40
#: Class of what stands before a text, of its end and of rare and unseen words; then single words, then bands.
START, END, RARE = 0, 1, 2
CLASSES = 3 + SINGLE + BANDS
#: Rows of weights for pairs of classes, and for the words of each class that holds several.
HASHED, OWN_ROWS = 1 << 13, 256
#: Most weights for halves of classes; small corpora have fewer.
MOST_WEIGHTS = 1 << 21
#: Pairs of classes counted together, those that share a row of weights next to each other.
COUNTED = 512
END_WORD, START_WORD = np.uint64(0), np.uint64(1)
#: Most words whose counts are sent to every task; the counts of others are joined.
MOST_WORDS = 1 << 19


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end after each, and where each text's tokens start."""
    hashes, first = word_hashes(texts)
    return np.insert(hashes, first[1:], END_WORD), first + np.arange(len(first))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text", 16 << 20):
                words, n = np.unique(_tokens(batch["text"])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))],
                                                 ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words in hash order with their counts and classes, and totals of the others."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    least: int
    tokens: int
    types: int
    rare_tokens: int
    rare_types: int
    once: int

    def __post_init__(self) -> None:
        """Line the words up class by class, frequent ones first, and weigh the halves of every class."""
        order = np.lexsort((self.words, -self.counts, self.classes))
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[order] = np.arange(len(order))
        self.bounds = np.searchsorted(self.classes[order], np.arange(CLASSES + 1))
        mass = np.concatenate([[0], np.cumsum(self.counts[order] + 0.5)])
        self.odds = np.zeros(len(order), dtype=np.float32)
        low, high = self.bounds[:-1], self.bounds[1:]
        while len(low):
            halved = high - low > 1
            low, high = low[halved], high[halved]
            middle = (low + high) // 2
            self.odds[middle] = np.log((mass[high] - mass[middle]) / (mass[middle] - mass[low]))
            low, high = np.concatenate([low, middle]), np.concatenate([middle, high])
        self.shares = _chance(self.odds.astype(float))

    @property
    def weights(self) -> int:
        """How many weights for halves of classes this corpus gets, a power of two."""
        return 1 << int(np.clip(np.log2(self.tokens + 1) + 1, 14, np.log2(MOST_WEIGHTS)))

    def classify(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's class and its place among the frequent words, -1 for others."""
        if not len(self.words):
            return np.full(len(tokens), RARE), np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        known = self.words[at] == tokens
        return np.where(known, self.classes[at], RARE), np.where(known, at, -1)

    def halvings(self, classes: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """From class to word: the tokens still open, where their range is halved, and if they lie above."""
        token = np.flatnonzero(at >= 0)
        place, low, high = self.place[at[token]], self.bounds[classes[token]], self.bounds[classes[token] + 1]
        while True:
            halved = high - low > 1
            if not halved.any():
                return
            token, place, low, high = token[halved], place[halved], low[halved], high[halved]
            middle = (low + high) // 2
            above = place >= middle
            yield token, middle, above
            low, high = np.where(above, middle, low), np.where(above, high, middle)


def frequent_words(counts: DataFrame, most: int = MOST_WORDS) -> Vocabulary:
    """The words that occur at least twice and so often that no more than ``most`` do."""
    # Counts in steps of a quarter power of two: a few hundred rows for any corpus.
    step = F.floor(F.log2("n") * 4)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("types"), F.min("n").alias("least")).orderBy(
        F.desc("step")).collect()
    taken, least = 0, 1 << 62
    for row in steps:
        taken += row.types
        if taken > most or row.least < 2:
            break
        least = row.least
    totals = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("n") < least, F.col("n"))),
                        F.count(F.when(F.col("n") < least, 1)), F.count(F.when(F.col("n") == 1, 1))).first()
    found = counts.filter(F.col("n") >= least).toPandas()
    words = found["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    words, n = words[order], found["n"].to_numpy(np.int64)[order]
    falling = np.lexsort((words, -n))
    others = falling[SINGLE:]
    classes = np.empty(len(n), dtype=np.int64)
    classes[falling[:SINGLE]] = 3 + np.arange(min(SINGLE, len(n)))
    before = np.cumsum(n[others]) - n[others]
    classes[others] = 3 + SINGLE + before * BANDS // max(n[others].sum(), 1)
    classes[words == END_WORD] = END
    return Vocabulary(words, n, classes, least, *(int(t or 0) for t in totals))


def _histories(values: np.ndarray, first: np.ndarray, start: int | np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The last and the last but one value before each token, ``start`` before a text."""
    last, before = np.full_like(values, start), np.full_like(values, start)
    last[1:], before[2:] = values[:-1], values[:-2]
    last[first[:-1]] = before[first[:-1]] = start
    second = first[:-1][np.diff(first) > 1] + 1
    before[second] = start
    return last, before


@dataclass
class Passage:
    """Tokens with their classes, places in the vocabulary and what stands before them."""

    classes: np.ndarray
    at: np.ndarray
    last: np.ndarray
    before: np.ndarray
    #: Row of the last word, -1 where its class says as much, and its hash.
    row: np.ndarray
    word: np.ndarray


def _passage(tokens: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> Passage:
    classes, at = vocabulary.classify(tokens)
    last, before = _histories(classes, first, START)
    with np.errstate(over="ignore"):
        word = mix(_histories(tokens, first, START_WORD)[0] + np.uint64(3))
    # Only the rare class and the bands hold several words.
    group = np.where(last == RARE, 0, last - SINGLE - 2)
    row = np.where(group >= 0, group * OWN_ROWS + (word % np.uint64(OWN_ROWS)).astype(np.int64), -1)
    return Passage(classes, at, last, before, row, word)


def _slots(word: np.ndarray, middle: np.ndarray, size: int) -> np.ndarray:
    """The hashed weight of a last word at some halvings."""
    with np.errstate(over="ignore"):
        mixed = (word ^ middle.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) & np.uint64(size - 1)).astype(np.int64)


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


def _rows_of_pairs(before: np.ndarray | int) -> np.ndarray:
    """The hashed weight row of ``before`` with each last class."""
    pair = np.asarray(before, dtype=np.uint64)[..., None] * np.uint64(CLASSES) + np.arange(CLASSES, dtype=np.uint64)
    return (mix(pair + np.uint64(1)) % np.uint64(HASHED)).astype(np.int64)


def _pairs_by_row() -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a class and the one after it in the order of their weight rows, and those rows."""
    rows = _rows_of_pairs(np.arange(CLASSES)).reshape(-1)
    pairs = np.argsort(rows, kind="stable")
    return pairs, rows[pairs]


def feature_parts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(name, at, cells, sums): what followed every feature in the texts of each task.

    ``cells`` marks which counts of a part aren't zero and ``sums`` holds only those, so a task sends no more
    than its texts gave.
    """
    size = vocabulary.weights
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, words = np.zeros(CLASSES ** 3), np.zeros((BANDS + 1, 2, OWN_ROWS, CLASSES))
        halves = np.zeros((size, 3))
        place_of_pair = np.argsort(_pairs_by_row()[0])
        for whole in batches:
            for batch in text_slices(whole, "text"):
                p = _passage(*_tokens(batch["text"]), sent.value)
                np.add.at(classes, place_of_pair[p.before * CLASSES + p.last] * CLASSES + p.classes, 1.0)
                own = p.row >= 0
                place = p.row[own] // OWN_ROWS * 2 * OWN_ROWS + p.row[own] % OWN_ROWS
                np.add.at(words.reshape(-1), place * CLASSES + p.classes[own], 1.0)
                np.add.at(words.reshape(-1), (place + OWN_ROWS) * CLASSES + p.before[own], 1.0)
                for token, middle, above in sent.value.halvings(p.classes, p.at):
                    slots = _slots(p.word[token], middle, size) * 3
                    np.add.at(halves.reshape(-1), slots, above.astype(float))
                    np.add.at(halves.reshape(-1), slots + 1, sent.value.shares[middle])
                    np.add.at(halves.reshape(-1), slots + 2, 1.0)
        for name, sums in (("classes", classes.reshape(-1, COUNTED * CLASSES)), ("words", words.reshape(BANDS + 1, -1)),
                           ("halves", halves.reshape(size >> 13, -1, 3))):
            for at, part in enumerate(sums):
                part = part.T.reshape(-1)  # numbers of a kind compress better together
                held = part != 0
                if held.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name]), pa.array([at]), pa.array([np.packbits(held).tobytes()]),
                         pa.array([part[held].astype(np.float32).tobytes()])], ["name", "at", "cells", "sums"])

    return docs.select("text").mapInArrow(run, "name string, at long, cells binary, sums binary")


def count_features(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(name, at, sums): what followed every feature in all texts, in parts.

    ``classes``: for pairs of classes that share weights, how often each class follows them. ``words``: for
    each class of several words, which classes follow their rows and stand before them. ``halves``: how often a
    last word was followed by the upper half, how often its class would expect it, and the number of both halves.
    """
    def added(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One running total for each part, however many tasks sent theirs.
        totals: dict[tuple[str, int], np.ndarray] = {}
        for name, at, cells, sums in (row for part in parts for row in part.itertuples(index=False)):
            held = np.unpackbits(np.frombuffer(cells, np.uint8)).view(bool)
            if (name, at) not in totals:
                totals[name, at] = np.zeros(len(held))
            totals[name, at][held] += np.frombuffer(sums, np.float32)
        for (name, at), total in totals.items():
            yield pd.DataFrame({"name": [name], "at": [at], "sums": [total.tobytes()]})

    return feature_parts(docs, vocabulary).repartition("name", "at").mapInPandas(
        added, "name string, at long, sums binary")


@dataclass
class ClassModel:
    """Softmax weights of the next class: by last class, by the one before, and by hashed pairs of both."""

    last: np.ndarray
    before: np.ndarray
    pair: np.ndarray

    def log_probability(self, before: int) -> np.ndarray:
        """Natural logarithms for each last class and next class."""
        logits = self.last + self.before[before] + self.pair[_rows_of_pairs(before)]
        top = logits.max(axis=1, keepdims=True)
        return logits - top - np.log(np.exp(logits - top).sum(axis=1, keepdims=True))


def _class_sums(counts: DataFrame, model: ClassModel | None) -> ClassModel:
    """How often each weight's feature and class were seen together, or ``model`` expects them to be.

    Pairs of classes are counted beside those that share their weights, so tasks send each row of weights about once.
    """
    sent = counts.sparkSession.sparkContext.broadcast(model)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, (pairs, rows) = sent.value, _pairs_by_row()
        last_sums, before_sums = np.zeros((CLASSES, CLASSES)), np.zeros((CLASSES, CLASSES))
        for at, cells in (row for part in parts for row in part[["at", "sums"]].itertuples(index=False)):
            own = slice(at * COUNTED, (at + 1) * COUNTED)
            (before, last), row = np.divmod(pairs[own], CLASSES), rows[own]
            found = np.frombuffer(cells).reshape(COUNTED, CLASSES)
            if now is not None:
                logits = now.last[last] + now.before[before] + now.pair[row]
                chance = np.exp(logits - logits.max(axis=1, keepdims=True))
                found = chance / chance.sum(axis=1, keepdims=True) * found.sum(axis=1, keepdims=True)
            np.add.at(last_sums, last, found)
            np.add.at(before_sums, before, found)
            pair_sums = np.zeros((row[-1] + 1 - row[0], CLASSES))
            np.add.at(pair_sums, row - row[0], found)
            yield pd.DataFrame({"name": ["pair"], "row": row[:1], "sums": [pair_sums.astype(np.float32).tobytes()]})
        for name, sums in (("last", last_sums), ("before", before_sums)):
            if sums.any():
                yield pd.DataFrame({"name": [name], "row": [0], "sums": [sums.astype(np.float32).tobytes()]})

    found = counts.filter("name = 'classes'").mapInPandas(run, "name string, row long, sums binary").toPandas()
    sent.destroy()
    total = ClassModel(np.zeros((CLASSES, CLASSES)), np.zeros((CLASSES, CLASSES)), np.zeros((HASHED, CLASSES)))
    for name, row, sums in found.itertuples(index=False):
        part = np.frombuffer(sums, np.float32).reshape(-1, CLASSES)
        getattr(total, name)[row:row + len(part)] += part
    return total


def train_classes(counts: DataFrame, vocabulary: Vocabulary, rounds: int = 12, prior: float = 2.0) -> ClassModel:
    """Maximise the likelihood of the class counts by gradient updates summed over all tasks.

    A weight moves by its gradient over the larger of its seen and expected count, divided by
    the three features that share every prediction; such steps cannot overshoot.
    """
    model = ClassModel(np.zeros((CLASSES, CLASSES)), np.zeros((CLASSES, CLASSES)), np.zeros((HASHED, CLASSES)))
    without_words = np.bincount(vocabulary.classes, minlength=CLASSES) == 0
    without_words[RARE] = False
    model.last[:, without_words] = -50
    seen = _class_sums(counts, None)
    for _ in range(rounds):
        expected = _class_sums(counts, model)
        for name in ("last", "before", "pair"):
            was, would = getattr(seen, name), getattr(expected, name)
            getattr(model, name)[:] += (was - would) / (np.maximum(was, would) + prior) / 3
    return model


@dataclass
class WordModel:
    """The class model as a table, weights of last words for classes and for halves of classes."""

    vocabulary: Vocabulary
    classes: np.ndarray
    words: np.ndarray
    #: Logarithm of what the weights of a last word's row add up to, by the class before it.
    scale: np.ndarray
    halves: np.ndarray

    def log_probability(self, p: Passage) -> np.ndarray:
        """Natural logarithm of each token's probability, for rare words that of their class."""
        out = self.classes[p.before * CLASSES + p.last, p.classes].astype(float)
        own = p.row >= 0
        out[own] += self.words[p.row[own], p.classes[own]] - self.scale[p.row[own], p.before[own]]
        for token, middle, above in self.vocabulary.halvings(p.classes, p.at):
            odds = self.vocabulary.odds[middle] + self.halves[_slots(p.word[token], middle, len(self.halves))]
            out[token] += np.log(_chance(np.where(above, odds, -odds)))
        return out


def train_words(counts: DataFrame, vocabulary: Vocabulary, model: ClassModel, rounds: int = 10,
                class_prior: float = 8.0, half_prior: float = 4.0) -> WordModel:
    """Add features of the last word to the class model.

    Every feature counts as seen ``prior`` times more than it was, followed by what the model without it expects.
    Weights rise where more was seen than expected, and fall where less was, until both agree.
    """
    classes = np.stack([model.log_probability(b) for b in range(CLASSES)]).astype(np.float32)
    sent = counts.sparkSession.sparkContext.broadcast(classes)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, at, sums in (row for part in parts for row in part.itertuples(index=False)):
            if name == "words":
                chance = np.exp(sent.value[:, at + SINGLE + 2 if at else RARE].astype(float))
                seen, before = np.frombuffer(sums).reshape(2, OWN_ROWS, CLASSES)
                more = class_prior / np.maximum(before.sum(axis=1, keepdims=True), 1)
                seen, before = seen + more * (before @ chance), before * (1 + more)
                weights = np.zeros((OWN_ROWS, CLASSES))
                for _ in range(rounds):
                    expected = np.exp(weights) * ((before / (np.exp(weights) @ chance.T)) @ chance)
                    weights += np.log((seen + 1e-9) / (expected + 1e-9))
                weights = np.stack([weights, np.log(np.exp(weights) @ chance.T)])
            else:
                above, expected, n = np.frombuffer(sums).reshape(3, -1)
                share = np.where(n > 0, expected / np.maximum(n, 1), 0.5)
                below = n - above + half_prior * (1 - share)
                weights = np.log((above + half_prior * share) / below * (1 - share) / share)
            yield pd.DataFrame({"name": [name], "at": [at], "sums": [weights.astype(np.float32).tobytes()]})

    found = counts.filter("name <> 'classes'").mapInPandas(run, counts.schema).toPandas()
    sent.destroy()
    words = np.zeros((BANDS + 1, 2, OWN_ROWS, CLASSES), dtype=np.float32)
    halves = np.zeros((vocabulary.weights >> 13, 1 << 13), dtype=np.float32)
    for name, at, weights in found.itertuples(index=False):
        (words if name == "words" else halves)[at].reshape(-1)[:] = np.frombuffer(weights, np.float32)
    return WordModel(vocabulary, classes.reshape(-1, CLASSES), words[:, 0].reshape(-1, CLASSES),
                     words[:, 1].reshape(-1, CLASSES), halves.reshape(-1))


def scored(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` (id, text) with n_tokens, n_known, train_tokens, base_score and score, learned from ``training``."""
    training = training.select("text")
    counts = written(count_words(training), "language_model_words")
    vocabulary = frequent_words(counts)
    features = written(count_features(training, vocabulary), "language_model_features")
    model = train_words(features, vocabulary, train_classes(features, vocabulary))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    base = np.log10(vocabulary.counts + 0.5)
    all_words = np.log10(vocabulary.tokens + 0.5 * (vocabulary.types + 1))
    # Of the rare class, as much is unseen as words were seen once.
    unseen = (vocabulary.once + 1) / (vocabulary.rare_tokens + vocabulary.once + 2)
    rare_words = vocabulary.rare_tokens + 0.5 * vocabulary.rare_types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                tokens, first = _tokens(batch["text"])
                text = np.repeat(np.arange(len(batch)), np.diff(first))
                passage = _passage(tokens, first, sent.value.vocabulary)
                frequent = passage.at >= 0
                score = sent.value.log_probability(passage) / np.log(10)
                own = np.where(frequent, base[passage.at] if len(base) else 0.0, 0.0)
                rare = np.bincount(text[~frequent], minlength=len(batch))
                offsets = np.concatenate([[0], np.cumsum(rare)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["row"], pa.array(np.diff(first)),
                     pa.array(np.bincount(text, own, minlength=len(batch))),
                     pa.array(np.bincount(text, score, minlength=len(batch))),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens[~frequent].view(np.int64)))],
                    ["id", "row", "n_tokens", "base", "score", "rare"])

    rows = written(docs.select("id", F.xxhash64("id", "text").alias("row"), "text").mapInArrow(
        run, f"id {dict(docs.dtypes)['id']}, row long, n_tokens long, base double, score double, rare array<long>"),
        "language_model_texts")
    # Words beyond the frequent ones: their counts come by a join.
    n = F.coalesce("n", F.lit(0))
    rare = (rows.filter(F.size("rare") > 0).dropDuplicates(["row"]).select("row", F.explode("rare").alias("word"))
            .groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(counts.filter(F.col("n") < vocabulary.least).select("word", "n"), "word", "left")
            .groupBy("row").agg(
                F.sum(F.when(n == 0, F.col("times")).otherwise(0)).alias("unseen"),
                F.sum(F.col("times") * F.log10(n + 0.5)).alias("rare_base"),
                F.sum(F.col("times") * F.when(n == 0, F.lit(float(np.log10(unseen)))).otherwise(
                    F.log10((n + 0.5) * float((1 - unseen) / max(rare_words, 1))))).alias("rare_score")))
    return rows.join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("n_tokens") - F.coalesce("unseen", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * float(all_words))
        .alias("base_score"), (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from four fifths of the documents."""
    docs = read(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 1
    return scored(docs, docs.filter(~held_out)).withColumn("held_out", held_out).select(
        F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

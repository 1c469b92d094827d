"""A text-quality classifier trained without hand-made labels.

1. Eight simple labellers vote good, bad or nothing on every text; most of them
   know one or two faults and are silent where they see none.
2. Expectation-maximisation over the counts of all vote patterns estimates how
   often each labeller is right, and so how likely a text with a pattern is
   good.
3. These posterior labels train a linear scorer on hashed words and word
   shapes, which then scores all texts; it also judges texts on which the
   labellers are silent or disagree.

The scorer is trained on about ``TRAINING_TEXTS`` texts, drawn by a hash of the
text; everything else covers all texts. A training text is reduced to its
distinct features where it is read, and copies of it to their number, so neither
long texts nor many copies burden the driver. Texts of few words lean towards 0.5. A null text counts as an empty one; texts without words score 0.
Repeated rows get the same score."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.text_bytes import hash_spans, is_letter, is_mark, text_blocks, word_spans

TRAINING_TEXTS = 12_000
#: Texts are drawn by the rest of their hash.
DRAWS = 1_000_003
WEIGHT_BITS = 18
EM_STEPS = 50
TRAINING_STEPS = 150
LEARNING_RATE = 0.5
#: Words without evidence that each text is taken to have besides its own.
SMOOTHING_WORDS = 10
#: Texts that score less are of low quality.
MIN_SCORE = 0.5
LABELLERS = ("symbols", "marks", "plain_words", "sentences", "capitals", "variety", "repeats", "top_word")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*<>@\\^_`{|}~")] = True
_UPPER = np.zeros(256, bool)
_UPPER[list(range(0x41, 0x5B))] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".?!")] = True
#: Letters keep only their case, digits and letters beyond ASCII only their sort.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[0x30:0x3A], _SHAPE[0x41:0x5B], _SHAPE[0x61:0x7B], _SHAPE[0x80:] = 0x30, 0x41, 0x61, 0x61


def _per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])


class TextBlock:
    """Words, votes and features of a block of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.starts, self.ends, self.before = word_spans(data, offsets)
        self.data, self.words = data, np.diff(self.before)
        self.hashes = hash_spans(data, self.starts, self.ends)
        self.text = np.repeat(np.arange(len(self.words)), self.words)
        self.offsets = offsets
        #: Words that repeat the one before them.
        self.same = np.zeros(len(self.hashes), bool)
        self.same[1:] = (self.hashes[1:] == self.hashes[:-1]) & (self.text[1:] == self.text[:-1])

    def votes(self) -> np.ndarray:
        """A number per text with one base-3 digit per labeller: 0 silent, 1 good, 2 bad."""
        data, offsets, words = self.data, self.offsets, self.words
        n = np.maximum(words, 1)
        letter = is_letter(data) | (data >= 0x80)
        letters = np.maximum(_per_text(letter, offsets), 1)
        symbols = _per_text(_SYMBOL[data], offsets) / n
        marks = _per_text(_SYMBOL[data] | is_mark(data), offsets) / letters
        capitals = _per_text(_UPPER[data], offsets) / letters
        stops = _per_text(_STOP[data], offsets) / n
        # A plain word is all letters, but for one mark at its end.
        inside = np.concatenate([[0], np.cumsum(~letter)])
        others = inside[self.ends - 1] - inside[self.starts]
        plain = np.bincount(self.text[(others == 0) & (letter[self.ends - 1] | (self.ends - self.starts > 1))], minlength=len(words)) / n
        order = np.lexsort((self.hashes, self.text))
        text, hashes = self.text[order], self.hashes[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        runs = np.flatnonzero(new)
        distinct, top = np.bincount(text[runs], minlength=len(words)), np.zeros(len(words), np.int64)
        np.maximum.at(top, text[runs], np.diff(np.append(runs, len(text))))
        variety = distinct / np.sqrt(n)
        repeats = np.bincount(self.text[self.same], minlength=len(words)) / n
        silent = np.zeros(len(words), bool)
        votes = [
            (silent, symbols > 0.15),
            (silent, marks > 0.2),
            (plain > 0.9, plain < 0.7),
            ((stops > 0.02) & (stops < 0.4), (stops < 0.005) & (words > 60) | (stops > 0.6)),
            (silent, capitals > 0.4),
            (silent, (variety < 4) & (words > 60)),
            (silent, (repeats > 0.15) & (words > 20)),
            (silent, (top > 0.15 * n) & (words > 20)),
        ]
        return np.where(words > 0, sum(np.where(bad, 2, good) * 3**k for k, (good, bad) in enumerate(votes)), 0).astype(np.int64)

    def features(self) -> np.ndarray:
        """Two feature numbers per word, one row each: for the word, and for its
        shape or, if it repeats the word before, for that."""
        shift = np.uint64(64 - WEIGHT_BITS)
        shapes = hash_spans(_SHAPE[self.data], self.starts, self.ends)
        shapes[self.same] = 0
        return np.stack([self.hashes >> shift, (shapes ^ np.uint64(0x5DEECE66D1234567)) >> shift]).astype(np.int64)


def posterior_good(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each vote pattern the probability that its texts are good, assuming
    that labellers err independently. Starts from the majority of the votes."""
    votes = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    balance = (votes == 1).sum(axis=1) - (votes == 2).sum(axis=1)
    good = 1 / (1 + np.exp(-balance.astype(float)))
    for _ in range(EM_STEPS):
        logs = []
        for weight in (counts * good, counts * (1 - good)):
            # How often each labeller is silent, votes good or votes bad on texts of this class; one pseudo-count each.
            rates = np.stack([((votes == v) * weight[:, None]).sum(axis=0) + 1 for v in range(3)])
            rates = np.log(rates / rates.sum(axis=0))
            logs.append(np.log(weight.sum() + 1) + rates[votes, np.arange(len(LABELLERS))].sum(axis=1))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return good


def _vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column(0)):
            patterns, counts = np.unique(TextBlock(data, offsets).votes(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(patterns), pa.array(counts)], names=["pattern", "n"])


def _sample_batches(rates: np.ndarray):
    """The drawn texts with their distinct features and how often each occurs."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(0)):
                block = TextBlock(data, offsets)
                pattern = block.votes()
                key = batch.column(1).slice(row, len(pattern)).to_numpy(zero_copy_only=False)
                chosen = np.flatnonzero((key % DRAWS / DRAWS < rates[pattern]) & (block.words > 0))
                features = block.features().astype(np.int32)
                cells = [np.unique(features[:, block.before[k] : block.before[k + 1]], return_counts=True) for k in chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[chosen]), pa.array(pattern[chosen])]
                    + [pa.array([x[part].astype(np.int32).tobytes() for x in cells], pa.binary()) for part in (0, 1)],
                    names=["key", "pattern", "features", "counts"],
                )

    return sample


def train_scorer(labels: np.ndarray, copies: np.ndarray, features: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps scaled per weight. A text's
    features are the shares of its words, and it counts once for each of its
    copies; classes count alike."""
    n = len(features)
    text = np.repeat(np.arange(n, dtype=np.int32), [len(x) for x in features])
    feature, value = (np.concatenate(x) if n else np.empty(0, np.int32) for x in (features, counts))
    lengths = np.bincount(text, value, n)
    value = (value / (lengths[text] / 2 + SMOOTHING_WORDS)).astype(np.float32)
    share = lengths / (lengths + 2 * SMOOTHING_WORDS)
    importance = sum(copies * x / max((copies * x).sum(), 1e-9) for x in (labels, 1 - labels))
    weights, bias, seen, seen_bias = np.zeros(1 << WEIGHT_BITS), 0.0, np.full(1 << WEIGHT_BITS, 1e-12), 1e-12
    for _ in range(TRAINING_STEPS if n else 0):
        score = np.bincount(text, weights[feature] * value, n) + bias * share
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels) * importance
        slope = np.bincount(feature, error[text] * value, len(weights)) + 1e-7 * weights
        seen, seen_bias = seen + slope**2, seen_bias + (error * share).sum() ** 2
        weights -= LEARNING_RATE * slope / np.sqrt(seen)
        bias -= LEARNING_RATE * (error * share).sum() / np.sqrt(seen_bias)
    return weights, bias


def fit_scorer(documents: DataFrame) -> tuple[np.ndarray, float]:
    """Weights and bias, from the votes on all of ``documents(text)``."""
    counted = documents.select("text").mapInArrow(_vote_batches, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    counts = counted.orderBy("pattern").toPandas()
    patterns, n = counts["pattern"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
    good = posterior_good(patterns, n)
    # Both classes give half of the training texts, or all they have.
    share = [min(1.0, TRAINING_TEXTS / 2 / max(x, 1e-9)) for x in ((n * good).sum(), (n * (1 - good)).sum())]
    rates, label = np.zeros(3 ** len(LABELLERS)), np.zeros(3 ** len(LABELLERS))
    rates[patterns], label[patterns] = good * share[0] + (1 - good) * share[1], good
    keyed = documents.selectExpr("text", "xxhash64(text) AS key").where(f"pmod(key, {DRAWS}) / {DRAWS}D < {rates.max(initial=0)}")
    drawn = keyed.mapInArrow(_sample_batches(rates), "key long, pattern long, features binary, counts binary")
    # Copies of a text are drawn together; one of them goes to the driver, with their number.
    texts = drawn.groupBy("key").agg(F.count("key").alias("copies"), *(F.first(c).alias(c) for c in ("pattern", "features", "counts"))).orderBy("key").toPandas()
    parts = ([np.frombuffer(x, np.int32) for x in texts[c]] for c in ("features", "counts"))
    return train_scorer(label[texts["pattern"].to_numpy(np.int64)], texts["copies"].to_numpy(np.float64), *parts)


def with_scores(documents: DataFrame, scorer: tuple[np.ndarray, float]) -> DataFrame:
    """``documents(text, ...)`` as ``row`` (all its columns) with the ``score``
    of each text from 0 to 1."""
    weights, bias = scorer
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            out = [np.empty(0)]
            for _, data, offsets in text_blocks(column):
                block = TextBlock(data, offsets)
                evidence = np.bincount(block.text, shared.value[block.features()].sum(axis=0), len(block.words))
                total = (evidence + bias * block.words) / (block.words + SMOOTHING_WORDS)
                out.append(np.where(block.words > 0, 1 / (1 + np.exp(-np.clip(total, -50, 50))), 0.0))
            yield pa.array(np.concatenate(out))

    score.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return documents.select(F.struct("*").alias("row"), F.arrow_udf(score, "double")("text").alias("score"))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that score at least ``MIN_SCORE``."""
    return with_scores(documents, fit_scorer(documents)).where(f"score >= {MIN_SCORE}").select("row.*")

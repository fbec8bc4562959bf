"""Tag toxic words with a linear-chain conditional random field, and score documents by its marginals.

The field has two states, toxic and clean, and features of each word: the word and its beginnings.
Labels come per document, so the toxic words of labelled documents are found first: the fewest pure features that together
explain the toxic ones.  These token labels train the field on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from panelkit.llm.texts import ALNUM_LOWER, alnum_words, code_points, read_table, word_starts

TRAINING_DOCUMENTS = 1500  # of each label, about; bounds the sample that trains the field
PIECE = 256  # words of a training sequence; scoring always takes whole texts
SLOTS = 1 << 18
STEPS, RATE, PENALTY = 60, 0.5, 0.01
MIN_PURITY, MIN_EXPLAINED, MIN_TOTAL, CLEAN_COST = 0.97, 3, 20, 10
TOXIC_WORD = 0.5  # least marginal of a reported word
TOXIC_DOCUMENT = 0.3
CACHE_WORDS = 1 << 19


def features(word: bytes) -> list[int]:
    """Hashes of the word's beginnings of 4 to 9 bytes and of the whole word; the lowest 3 bits tell how specific each is."""
    parts = [b"^" + word[:k] if len(word) > k else b"" for k in range(4, 10)]
    return [xxh3_64_intdigest(part) >> 3 << 3 | i if part else 0 for i, part in enumerate([*parts, b"=" + word], 1)]


def toxic_words(texts: list[np.ndarray], toxic: list[bool], feature: np.ndarray) -> np.ndarray:
    """Which words are toxic, by a small set of features, hardly found in clean documents, of which nearly every toxic one has some.

    ``feature`` has a row for each word, ``texts`` the words' numbers.  Features are taken greedily by how many toxic documents they explain that
    none before did, so a word that copies of one toxic document share doesn't count once that document is explained.  Each of the few documents
    left then adds its most common one, if ``MIN_TOTAL`` toxic documents have it.
    """
    held = [np.unique(feature[np.unique(text)]) for text in texts]
    bad, good = ([h for h, t in zip(held, toxic, strict=True) if t == kind] for kind in (True, False))
    if not bad:
        return np.zeros(len(feature), bool)
    found, total = np.unique(np.concatenate(bad), return_counts=True)
    clean = np.zeros(len(found))
    for h in good:
        clean[np.searchsorted(found, h[np.isin(h, found, assume_unique=True)])] += 1
    clean *= len(bad) / max(len(good), 1)
    pure = (found > 0) & (total >= MIN_EXPLAINED) & (total >= MIN_PURITY * (total + clean))
    cost = {int(f): CLEAN_COST * c for f, c in zip(found[pure], clean[pure], strict=True)}
    unexplained = [set(h[np.isin(h, found[pure], assume_unique=True)].tolist()) for h in bad]
    counts, chosen = Counter(f for fs in unexplained for f in fs), []
    while counts:
        best = max(counts, key=lambda f: (counts[f] - cost[f], f & 7, f))
        if counts[best] < MIN_EXPLAINED:
            break
        chosen.append(best)
        for fs in [fs for fs in unexplained if best in fs]:
            counts.subtract(fs)
        unexplained = [fs for fs in unexplained if best not in fs]
    often = dict(zip(found[pure].tolist(), total[pure].tolist(), strict=True))
    chosen += [f for fs in unexplained if fs and often[f := max(fs, key=lambda f: (often[f], f & 7, f))] >= MIN_TOTAL]
    return np.isin(feature, np.array(chosen, np.uint64)).any(axis=1)


class Chains:
    """Sequences of some lengths, laid end to end, whose chains are all followed at once.

    ``place`` orders the words by their position, the longest sequences first, so the words at one
    position lie together and continue the first ones of the position before.
    """

    def __init__(self, lengths: np.ndarray):
        start = np.concatenate(([0], np.cumsum(lengths)))
        order = np.argsort(-lengths, kind="stable")
        longest = int(lengths.max(initial=0))
        self.alive = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
        self.begin = np.concatenate(([0], np.cumsum(self.alive))).astype(np.int64)
        rank = np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths))
        position = np.arange(start[-1]) - np.repeat(start[:-1], lengths)
        self.place = self.begin[position] + np.repeat(rank, lengths)

    def messages(self, toxic: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic by what precedes it (itself included), and by what follows it.

        ``toxic`` is what the word alone says, in the order of ``place``; ``move`` weighs each step between states.
        """
        ahead, back = toxic.copy(), np.full(len(toxic), 0.5)
        (m00, m01), (m10, m11) = move.tolist()
        for t in range(1, len(self.alive)):
            here = slice(self.begin[t], self.begin[t + 1])
            a, p = ahead[self.begin[t - 1] : self.begin[t - 1] + self.alive[t]], toxic[here]
            x = (m01 + (m11 - m01) * a) * p
            ahead[here] = x / (x + (m00 + (m10 - m00) * a) * (1 - p))
        for t in range(len(self.alive) - 1, 0, -1):
            here = slice(self.begin[t], self.begin[t + 1])
            b, p = back[here], toxic[here]
            x, y = p * b, (1 - p) * (1 - b)
            one = m11 * x + m10 * y
            back[self.begin[t - 1] : self.begin[t - 1] + self.alive[t]] = one / (one + m01 * x + m00 * y)
        return ahead, back


def _alone(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _joined(ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    return ahead * back / (ahead * back + (1 - ahead) * (1 - back))


def marginals(score: np.ndarray, lengths: np.ndarray, move: np.ndarray) -> np.ndarray:
    """The probability that each word is toxic, given its whole text.  ``score`` is its weight for toxic against clean."""
    chains = Chains(lengths)
    toxic = np.empty(len(score))
    toxic[chains.place] = _alone(score)
    return _joined(*chains.messages(toxic, move))[chains.place]


def train(texts: Iterable[list[bytes]], toxic: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Weights by feature slot (the last one is the bias), and between states, by gradient ascent on the likelihood."""
    numbers: dict[bytes, int] = {}
    texts = [np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64) for words in texts]
    feature = np.array([features(w) for w in numbers], np.uint64).reshape(-1, 7)
    bad, size = toxic_words(texts, toxic, feature), len(numbers)
    del numbers
    slot, used = (feature // 8 % SLOTS).astype(np.int64), feature > 0
    pieces = [(text[i : i + PIECE], t) for text, t in zip(texts, toxic, strict=True) for i in range(0, len(text), PIECE)]
    weights, moves = np.zeros(SLOTS + 1), np.zeros((2, 2))
    weights[SLOTS] = -3.0
    if not pieces:
        return weights.astype(np.float32), np.exp(moves)
    word = np.concatenate([text for text, _ in pieces])
    lengths = np.array([len(text) for text, _ in pieces])
    label = bad[word] & np.repeat([t for _, t in pieces], lengths)
    chains = Chains(lengths)
    for values in (word, label):
        values[chains.place] = values.copy()
    later = np.arange(chains.begin[1], len(word))  # each word but the first ones, and the word before it
    earlier = later - np.repeat(chains.alive[:-1], chains.alive[1:])
    seen_moves = np.bincount(2 * label[earlier] + label[later], minlength=4).reshape(2, 2)
    speed, move_speed = np.full(SLOTS + 1, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(STEPS):
        toxic_alone = _alone((weights[slot] * used).sum(axis=1) + weights[SLOTS])[word]
        move = np.exp(moves)
        ahead, back = chains.messages(toxic_alone, move)
        miss = label - _joined(ahead, back)
        a, right = ahead[earlier], toxic_alone[later] * back[later]
        wrong = (1 - toxic_alone[later]) * (1 - back[later])
        joint = np.stack([(1 - a) * wrong * move[0, 0], (1 - a) * right * move[0, 1], a * wrong * move[1, 0], a * right * move[1, 1]])
        expected = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
        slope = np.bincount(slot.ravel(), (np.bincount(word, miss, size)[:, None] * used).ravel(), SLOTS + 1) - PENALTY * weights
        slope[SLOTS] += miss.sum()
        move_slope = seen_moves - expected - PENALTY * moves
        speed += slope**2
        move_speed += move_slope**2
        weights += RATE * slope / np.sqrt(speed)
        moves += RATE * move_slope / np.sqrt(move_speed)
    return weights.astype(np.float32), np.exp(moves)


class Scores(dict):
    """The field's weight for each word, worked out once for every distinct word of a task."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = float(self.weights[[f // 8 % SLOTS for f in features(word) if f]].sum() + self.weights[SLOTS])
        return value


RESULT = "score double, spans array<struct<start:int,end:int>>"


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], result: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``result``: the highest marginal of a word, and the toxic words' code-point offsets.

    A NULL text, or one without words, scores 0.  Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, move = shared.value
        scores = Scores(weights)
        for batch in batches:
            yield _tag(batch, scores, move)

    return docs.withColumn(result, tag(F.col("text").cast("binary")))


def _tag(batch: pa.Array, scores: Scores, move: np.ndarray) -> pa.Array:
    texts = [t.as_py() or b"" for t in batch]
    parts = [np.fromiter(map(scores.__getitem__, alnum_words(t)), np.float64) for t in texts]
    lengths = np.array([len(p) for p in parts], np.int64)
    toxic = marginals(np.concatenate(parts), lengths, move) if len(parts) else np.zeros(0)
    highest, spans, at = [], [], 0
    for text, n in zip(texts, lengths.tolist(), strict=True):
        own = toxic[at : at + n]
        at += n
        highest.append(float(own.max()) if n else 0.0)
        bad = np.flatnonzero(own >= TOXIC_WORD)
        if len(bad):
            starts, ends = word_starts(text.translate(ALNUM_LOWER))
            offsets = code_points(text, np.stack([starts[bad], ends[bad]], axis=1)).tolist()
            spans.append([{"start": a, "end": b} for a, b in offsets])
        else:
            spans.append([])
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.StructArray.from_arrays([pa.array(highest, pa.float64()), pa.array(spans, span_type)], names=["score", "spans"])


def train_on(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Train on about ``documents`` labelled documents of each label, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a NULL in either are left out.
    """
    labels = labels.select("doc_id", (F.col("toxic") > 0).alias("toxic")).dropna().distinct()
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), documents / max(counts.get(True, 0), 1)).otherwise(documents / max(counts.get(False, 0), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = sorted((bytes(r["text"] or b""), r["toxic"]) for r in rows.select("text", "toxic").distinct().collect())
    return train((alnum_words(text) for text, _ in sample), [toxic for _, toxic in sample])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt without a held-out quarter of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_on(docs, read_table(spark, folder, "labels").filter(~held_out))
    score = F.col("toxicity.score")
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"),
        (score >= TOXIC_DOCUMENT).cast("int").alias("predicted"), F.col("toxicity.spans").alias("spans"),
    )

"""Quality rules: repetition and length rules, and perplexity bands of an n-gram model of bytes.

The model is an interpolated modified Kneser-Ney model of order 4 over the bytes of UTF-8 text, all 256 of them.  Spark
counts the n-grams.  What is shared with every task is a sorted array for each order: 4-byte codes of the
n-grams seen with their probabilities.  These arrays follow the writing systems in the corpus, not the number of texts.
The model shows what ordinary text looks like, so it learns from every text but those strewn with symbols; all are scored.
A document is rejected when its perplexity lies outside its language's band, which is wider for
short texts: their mean over few bytes varies more.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.texts import per_text, read_table, return_memory
from panelkit.session import new_scratch_folder

ORDER = 4
START = b"\n" * (ORDER - 1)  # what stands before a text
BAND_WIDTH = 2.0  # interquartile ranges beyond the quartiles of log-perplexity, for a text of median length
LEAST_SPREAD = 0.025  # texts of one language differ at least so much; uniform collections would reject every odd word otherwise
NOISE_BYTES = 2000  # a text of this length varies as much by chance as texts differ from one another
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
WORDS_A_SYMBOL = 10
COUNT_CHUNK = 2 << 20


def codes(text: bytes) -> np.ndarray:
    """The code of the n-gram that ends at each byte: its bytes as one number.  A text starts after line ends."""
    c = np.frombuffer(START + text, np.uint8).astype(np.uint32)
    return c[:-3] << 24 | c[1:-2] << 16 | c[2:-1] << 8 | c[3:]


def symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, SYMBOLS))


def ordinary(text: bytes) -> bool:
    """Whether a text has at most one symbol in ``WORDS_A_SYMBOL`` words, so that the model learns from it."""
    return WORDS_A_SYMBOL * symbols(text) <= len(text.split())


def ngram_counts(docs: DataFrame) -> DataFrame:
    """``code``, ``n``: how often each n-gram stands in all ordinary texts, summed first within each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        seen, times, waiting, size = np.zeros(0, np.uint32), np.zeros(0, np.int64), [], 0

        def add() -> None:
            nonlocal seen, times
            code, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            seen, place = np.unique(np.concatenate((seen, code)), return_inverse=True)
            total = np.zeros(len(seen), np.int64)
            total[place[: len(times)]] = times
            total[place[len(times) :]] += n
            times = total

        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or b""
                if not ordinary(text):
                    continue
                waiting.append(codes(text))
                size += len(waiting[-1])
                if size > COUNT_CHUNK:
                    add()
                    size = 0
        if waiting:
            add()
        for at in range(0, len(seen), 1 << 16):
            part = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array(seen[part].astype(np.int64)), pa.array(times[part])], ["code", "n"])

    text = docs.select(F.col("text").cast("binary"))
    return text.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


class Places:
    """Where each of a set of distinct codes stands: hash tables, each holding what found its slot taken in those before."""

    def __init__(self, known: np.ndarray):
        self.known, self.tables, left = known, [], np.arange(len(known), dtype=np.int32)
        while len(left):
            factor, shift = np.uint32(0x9E3779B1 + 0x3C6EF362 * len(self.tables) & 0xFFFFFFFF), np.uint32(29 - len(left).bit_length())
            table, slot = np.zeros(1 << 32 - int(shift), np.int32), known[left] * factor >> shift
            table[slot] = left
            self.tables.append((factor, shift, table))
            left = left[table[slot] != left]

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each wanted code, and which of them are unknown."""
        at, missing = np.zeros(len(wanted), np.int32), np.arange(len(wanted))
        for i, (factor, shift, table) in enumerate(self.tables):
            if i == 0:
                at = table[wanted * factor >> shift]
                missing = np.flatnonzero(self.known[at] != wanted)
            elif len(missing):
                code = wanted[missing]
                at[missing] = place = table[code * factor >> shift]
                missing = missing[self.known[place] != code]
        return at, missing


@dataclass
class Level:
    """The n-grams of one order that were seen, and the weight of the next lower order after each of their contexts."""

    codes: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray

    @cached_property
    def places(self) -> tuple[Places, Places]:
        return Places(self.codes), Places(self.contexts)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "places"}  # built anew where the model is used


@dataclass
class KneserNey:
    """The levels of all orders, the lowest first."""

    levels: list[Level]

    def probability(self, code: np.ndarray) -> np.ndarray:
        """Probability of the last byte of each n-gram after the bytes before it.

        An n-gram that was not seen has that of its shorter end, by the weight of its context.
        """
        if not self.levels:
            return np.full(len(code), 1 / 256, np.float32)
        level, lower = self.levels[-1], KneserNey(self.levels[:-1])
        grams, contexts = level.places
        at, missing = grams.find(code)
        found = level.probabilities[at] if len(level.codes) else np.empty(len(code), np.float32)
        if len(missing):
            rest = code[missing]
            weight = np.ones(len(rest), np.float32)
            if len(level.contexts):
                at, unknown = contexts.find(rest >> 8)
                weight = level.weights[at]
                weight[unknown] = 1
            found[missing] = weight * lower.probability(_end(rest, len(lower.levels)))
        return found


def _end(code: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` bytes of n-grams."""
    return code & np.uint32((1 << 8 * order) - 1)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """The modified Kneser-Ney discounts of counts 0, 1, 2 and 3 or more."""
    n1, n2, n3, n4 = (max(int((counts == k).sum()), 1) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    raw = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0, *(min(max(d, 0.1), k) for k, d in zip((0.9, 1.9, 2.9), raw[1:], strict=True))])


def kneser_ney(code: np.ndarray, n: np.ndarray) -> KneserNey:
    """Estimate the model from the counts of the n-grams of the highest order, codes ascending.

    Lower orders count the distinct bytes before an n-gram.  Without any count, every byte is equally likely.
    """
    counted = [(code.astype(np.uint32), n)]
    for order in range(ORDER - 1, 0, -1):
        counted.append(np.unique(_end(counted[-1][0], order), return_counts=True))
    model = KneserNey([])
    for order, (gram, count) in enumerate(reversed(counted)):
        discount = _discounts(count)[np.minimum(count, 3)]
        context, first, place = np.unique(gram >> 8, return_index=True, return_inverse=True)
        total = np.add.reduceat(count, first) if len(first) else np.zeros(0)
        weight = np.add.reduceat(discount, first) / total if len(first) else np.zeros(0)
        seen = (count - discount) / total[place] + weight[place] * model.probability(_end(gram, order))
        model = KneserNey([*model.levels, Level(gram, seen.astype(np.float32), context, weight.astype(np.float32))])
    return model


def train(docs: DataFrame) -> KneserNey:
    """The model of all ordinary texts.  One count for each distinct n-gram reaches the Spark driver."""
    counts = ngram_counts(docs).orderBy("code").toArrow()
    return kneser_ney(counts["code"].to_numpy(), counts["n"].to_numpy())


def log_perplexity(model: KneserNey, text: bytes) -> float | None:
    """Mean negative log-probability of a byte; None for an empty text."""
    return float(-np.log(model.probability(codes(text))).mean(dtype=np.float64)) if text else None


def language_bands(docs: DataFrame, model: KneserNey) -> DataFrame:
    """``_band_lang``, ``_middle``, ``_width``: median log-perplexity and half the band's width for endless texts.

    A stored table with one row for each language, however rare, so Spark chooses how to join it by its size.  The NULL
    language has the band of the whole corpus.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        return lambda text: (log_perplexity(model, text),)

    score = per_text(make, "score double")("text")["score"].alias("score")
    scores = docs.select("lang", F.octet_length("text").alias("size"), score).filter("score is not null")
    # Exact over rounded values: few distinct ones, and the same bands in every run.
    cuts = F.percentile(F.round("score", 3), [0.25, 0.5, 0.75]).alias("q")
    size = F.pow(2.0, F.percentile(F.round(F.log2("size"), 1), 0.5)).alias("size")
    groups = scores.rollup("lang").agg(F.grouping("lang").alias("whole"), cuts, size).filter("whole = 1 or lang is not null")
    spread = F.greatest(F.col("q")[2] - F.col("q")[0], F.lit(LEAST_SPREAD))
    width = (BAND_WIDTH + 0.5) * spread / F.sqrt(1 + NOISE_BYTES / F.col("size"))
    path = new_scratch_folder(docs.sparkSession, "language-bands")
    groups.select(F.col("lang").alias("_band_lang"), F.col("q")[1].alias("_middle"), width.alias("_width")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``REPEAT_WINDOW`` words that stand in the text twice or more."""
    windows = list(zip(*(words[i:] for i in range(REPEAT_WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, reached = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + REPEAT_WINDOW - max(at, reached)
            reached = at + REPEAT_WINDOW
    return covered


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


RESULT = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
base_failed boolean, log_perplexity double, kept boolean"""


def judge(docs: DataFrame, result: str = "quality") -> DataFrame:
    """``docs`` (``text``, ``lang``) with a struct column ``result``: the rules' measures and the verdict ``kept``.

    A NULL or empty text has no words and is rejected.  A NULL language uses the band of the whole corpus.
    Repeated rows count as often as they stand.
    """
    model = train(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    bands = language_bands(docs, model)
    banded = docs.join(bands, F.col("lang").eqNullSafe(F.col("_band_lang")), "left")
    judged = per_text(partial(_judge, shared), RESULT)("text", F.col("_middle"), F.col("_width"))
    return banded.withColumn(result, judged).drop(*bands.columns)


def _judge(shared):
    model = shared.value

    def one(text: bytes, middle: float | None, width: float | None) -> tuple:
        words = text.split()
        repeated = repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words)
        score = log_perplexity(model, text)
        return (
            len(words), len(b"".join(words).decode()), symbols(text),
            duplicate_lines(text), repeated, failed, score, not failed and abs(score - middle) <= width * math.sqrt(1 + NOISE_BYTES / len(text)),
        )

    return one


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of every document, and whether it is kept."""
    return judge(read_table(spark, folder, "documents").select("doc_id", "text", "lang")).select("doc_id", "quality.*")

"""Score texts with a Katz backoff model: Good-Turing discounted bigrams, backed off to unigrams.

The counts lie in two stored tables, partitioned by word and by history.  Chunks of documents send their distinct words and
word pairs there, with their own counts, and get back what the whole corpus knows of them (see ``chunks``).

A word seen r times after a history seen n times has probability d(r) r / (n + 1/2).  What this leaves goes to
the words not seen after the history, in proportion to their unigram probabilities, so that all sum to one.  Unigrams leave
their rest to one class of unknown words.  The end of a text is a token, and the history of the first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import chunks
from panelkit.llm.texts import lower_words, read_table
from panelkit.session import scratch_root

END = b"\n"  # holds white space, so it is never a word
CHUNK_BYTES = 10 << 20  # a chunk names each of its words and pairs once, so larger ones store fewer
DISCOUNTED = 5  # counts up to this one are discounted


def tokens(text: bytes) -> list[bytes]:
    return [*lower_words(text), END]


def discounts(seen: np.ndarray) -> np.ndarray:
    """Katz's discount factor of the counts 0 to ``DISCOUNTED`` + 1 and more; ``seen[r]`` items have count r."""
    factors = np.ones(DISCOUNTED + 2)
    if seen[1]:
        common = (DISCOUNTED + 1) * seen[DISCOUNTED + 1] / seen[1]
        for r in range(1, DISCOUNTED + 1):
            if seen[r] and common < 1:
                factors[r] = np.clip(((r + 1) * seen[r + 1] / (r * seen[r]) - common) / (1 - common), 0.1, 1)
    return factors


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * factors[np.minimum(counts, DISCOUNTED + 1)]


class Unigrams:
    """Probabilities of words by their training counts."""

    def __init__(self, seen: np.ndarray, words: int, total: int):
        self.factors, self.words, self.total = discounts(seen), words, total
        r = np.arange(DISCOUNTED + 2)
        kept = total - (seen * r)[: DISCOUNTED + 1].sum() + discounted(r, self.factors)[: DISCOUNTED + 1] @ seen[: DISCOUNTED + 1]
        self.unknown = 1 - kept / (total + 0.5)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, discounted(counts, self.factors) / (self.total + 0.5), self.unknown)


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[: DISCOUNTED + 2]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A chunk's distinct words with their counts in its training texts, by bucket."""
    for text in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
        items, lengths, bucket = (chunks.unpack(text[c]) for c in ("items", "lengths", "buckets"))
        vocabulary = chunks.unpack_words(text["vocabulary"])
        train = np.repeat(np.array([r["train"] for r in text["rows"]], bool), lengths)
        n = np.bincount(items[train], minlength=len(vocabulary))
        rows = [
            (b, text["chunk"], chunks.pack_words([vocabulary[i] for i in own.tolist()]), chunks.pack(n[own]))
            for b, own in chunks.by_bucket(bucket)
        ]
        yield chunks.rows_to_batch(rows, ["bucket", "chunk", "words", "n"], [pa.int32(), pa.string(), pa.binary(), pa.binary()])


def _word_table(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[str, np.ndarray]], np.ndarray]]:
    """For each bucket of a partition: its chunks with the numbers of their words, and the words' total counts."""
    found: dict[int, tuple[dict, list, list]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            numbers, asked, counts = found.setdefault(row["bucket"], (chunks._Numbers(), [], []))
            words = chunks.unpack_words(row["words"])
            asked.append((row["chunk"], np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))))
            counts.append(chunks.unpack(row["n"]))
    for bucket, (numbers, asked, counts) in found.items():
        yield bucket, asked, np.bincount(np.concatenate([a for _, a in asked]), np.concatenate(counts), len(numbers)).astype(np.int64)


ANSWER = "chunk string, kind string, bucket int, first binary, second binary"
ANSWER_NAMES, ANSWER_TYPES = ["chunk", "kind", "bucket", "first", "second"], [pa.string(), pa.string(), pa.int32(), pa.binary(), pa.binary()]


def _ids(counts: np.ndarray, bucket: int, buckets: int) -> np.ndarray:
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return rank * buckets + bucket


def _answer_words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """An id for each word, small for frequent ones, and its count.  An id modulo ``buckets`` is the word's bucket.

    Each bucket also states what it adds to the corpus's statistics, and its words that may be frequent ones.
    """
    for bucket, asked, counts in _word_table(batches):
        ids = _ids(counts, bucket, buckets)
        for chunk, own in asked:
            row = (chunk, "words", bucket, chunks.pack(ids[own]), chunks.pack(counts[own]))
            yield chunks.rows_to_batch([row], ANSWER_NAMES, ANSWER_TYPES)
        often = counts >= _hot(int(counts.sum()), buckets)
        values = np.array([*_counts_of_counts(counts), (counts > 0).sum(), counts.sum()])
        rows = [(None, "statistics", bucket, chunks.pack(values), None), (None, "often", bucket, chunks.pack(ids[often]), chunks.pack(counts[often]))]
        yield chunks.rows_to_batch(rows, ANSWER_NAMES, ANSWER_TYPES)


def _hot(total: int, buckets: int) -> int:
    """From this count on, a word's pairs are spread over all buckets; fewer than 4 * ``buckets`` words are that frequent."""
    return total // (4 * buckets) + 1


def _word_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in batches for r in batch.to_pylist()):
        values = chunks.unpack(row["first"])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values, pa.int64())], ["what", "n"])


def _frequent_words(batches: Iterator[pa.RecordBatch], hot: int) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in batches for r in batch.to_pylist()):
        ids, counts = chunks.unpack(row["first"]), chunks.unpack(row["second"])
        yield pa.RecordBatch.from_arrays([pa.array(ids[counts >= hot], pa.int64())], ["id"])


class Pairs:
    """The distinct word pairs of a chunk, in the order in which they are asked for."""

    def __init__(self, text: dict, answers: dict[int, dict], buckets: int, hot: int):
        self.items, self.lengths, word_bucket = (chunks.unpack(text[c]) for c in ("items", "lengths", "buckets"))
        self.train = np.repeat(np.array([r["train"] for r in text["rows"]], bool), self.lengths)
        ids, self.counts = np.zeros((2, len(word_bucket)), np.int64)
        for numbers, row in chunks.in_item_order(word_bucket, answers):
            ids[numbers], self.counts[numbers] = chunks.unpack(row["first"]), chunks.unpack(row["second"])
        last = np.cumsum(self.lengths) - 1
        before = np.concatenate(([0], self.items[:-1]))
        before[np.concatenate(([0], last[:-1] + 1))] = self.items[last]  # a text's last token is its end
        code, self.place = np.unique(before * len(ids) + self.items, return_inverse=True)
        history, word = code // len(ids), code % len(ids)
        # The pairs of a frequent history are spread over all buckets by their words.
        bucket = np.where(self.counts[history] >= hot, (ids[history] + ids[word]) % buckets, ids[history] % buckets)
        order = np.lexsort((ids[word], ids[history], bucket))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.place = rank[self.place]
        self.bucket, self.history, self.word, self.word_count = bucket[order], ids[history][order], ids[word][order], self.counts[word][order]


def _ask_pairs(buckets: int, hot: int, texts: pa.Table, answers: pa.Table) -> pa.Table:
    text = chunks.the_only(texts)
    pairs = Pairs(text, {r["bucket"]: r for r in answers.to_pylist()}, buckets, hot)
    n = np.bincount(pairs.place[pairs.train], minlength=len(pairs.bucket))
    rows = []
    for b, own in chunks.by_bucket(pairs.bucket):
        steps = np.diff(pairs.history[own], prepend=0)  # ascending
        rows.append((b, text["chunk"], *map(chunks.pack, (steps, pairs.word[own], pairs.word_count[own], n[own]))))
    names, types = ["bucket", "chunk", "steps", "word", "word_n", "n"], [pa.int32(), pa.string(), *[pa.binary()] * 4]
    return pa.Table.from_batches([chunks.rows_to_batch(rows, names, types)])


class PairTable:
    """The pairs of one bucket with their counts over the corpus, and sums for each of its histories."""

    def __init__(self, rows: list[dict], unigrams: Unigrams):
        self.asked = [(r["chunk"], len(chunks.unpack(r["n"]))) for r in rows]
        steps, word, word_n, n = (([chunks.unpack(r[c]) for r in rows]) for c in ("steps", "word", "word_n", "n"))
        self.histories, history = np.unique(np.concatenate([np.cumsum(s) for s in steps]), return_inverse=True)
        word, self.word_n = np.concatenate(word), np.concatenate(word_n)
        words, word = np.unique(word, return_inverse=True)
        pair, first, self.pair = np.unique(history * len(words) + word, return_index=True, return_inverse=True)
        self.history, self.counts = history, np.bincount(self.pair, np.concatenate(n), len(pair)).astype(np.int64)
        seen, owner, size = self.counts > 0, pair // len(words), len(self.histories)
        owner, own = owner[seen], self.counts[seen]
        by_count = np.bincount(owner * (DISCOUNTED + 2) + np.minimum(own, DISCOUNTED + 1), own, size * (DISCOUNTED + 2))
        lower = np.bincount(owner, unigrams.probability(self.word_n[first][seen]), size)
        # For each history: occurrences by count of the pair, and the unigram probability of the words seen after it.
        self.sums = np.column_stack([by_count.reshape(size, -1), lower])


def _pair_tables(batches: Iterator[pa.RecordBatch], unigrams: Unigrams) -> Iterator[tuple[int, PairTable]]:
    found: dict[int, list[dict]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            found.setdefault(row["bucket"], []).append(row)
    for bucket in list(found):
        yield bucket, PairTable(found.pop(bucket), unigrams)


def _pair_statistics(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Counts of counts (history -1), and the sums of the frequent histories."""
    unigrams, frequent = shared.value
    for _, table in _pair_tables(batches, unigrams):
        sums = np.array([*_counts_of_counts(table.counts), 0.0])
        often = np.flatnonzero(np.isin(table.histories, frequent))
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *table.histories[often].tolist()], pa.int64()), pa.array([sums.tolist(), *table.sums[often].tolist()], pa.list_(pa.float64()))],
            ["history", "sums"],
        )


def _answer_pairs(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """The log-probability of each pair asked for."""
    unigrams, factors, frequent = shared.value
    for bucket, table in _pair_tables(batches, unigrams):
        sums = table.sums
        for i in np.flatnonzero(np.isin(table.histories, list(frequent))):
            sums[i] = frequent[int(table.histories[i])]
        total, kept = sums[:, :-1].sum(axis=1), sums[:, :-1] @ factors
        backoff = np.where(total > 0, (1 - kept / (total + 0.5)) / (1 - sums[:, -1]), 1.0)
        n = table.counts[table.pair]
        p = np.where(n > 0, discounted(n, factors) / (total[table.history] + 0.5), backoff[table.history] * unigrams.probability(table.word_n))
        logs, at = np.log10(p).astype("<f4"), 0
        for chunk, size in table.asked:
            row = (chunk, "pairs", bucket, chunks.pack(logs[at : at + size].view("<u4")), None)
            at += size
            yield chunks.rows_to_batch([row], ANSWER_NAMES, ANSWER_TYPES)


def _score(buckets: int, hot: int, shared, texts: pa.Table, answers: pa.Table) -> pa.Table:
    text, answers, unigrams = chunks.the_only(texts), answers.to_pylist(), shared.value[0]
    pairs = Pairs(text, {r["bucket"]: r for r in answers if r["kind"] == "words"}, buckets, hot)
    logs = np.zeros(len(pairs.bucket))
    for own, row in chunks.in_item_order(pairs.bucket, {r["bucket"]: r for r in answers if r["kind"] == "pairs"}):
        logs[own] = chunks.unpack(row["first"]).astype("<u4").view("<f4")
    counts = pairs.counts[pairs.items]
    plain = np.log10((counts + 0.5) / (unigrams.total + 0.5 * (unigrams.words + 1)))
    starts = np.cumsum(pairs.lengths) - pairs.lengths
    columns = [np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), plain, logs[pairs.place])]
    ids = pa.array([r["doc_id"] for r in text["rows"]], pa.int64())
    return pa.table([ids, pa.array([r["train"] for r in text["rows"]], pa.bool_()), pa.array(pairs.lengths), *map(pa.array, columns)], SCORES)


SCORES = ["doc_id", "trained_on", "n_tokens", "n_known", "base_score", "score"]


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """The log10 probability of each text under a model of the texts where ``training`` holds.

    ``base_score`` is that of smoothed unigrams, ``train_tokens`` the number of tokens learnt from.  NULL and empty texts consist of
    their end.  Without training texts, every token is unknown and has probability one.
    """
    spark = docs.sparkSession
    scratch_root(spark)
    buckets = chunks.bucket_count(spark)
    row = F.struct("doc_id", F.coalesce(training, F.lit(False)).alias("train")).alias("row")
    docs = docs.select(row, F.col("text").cast("binary"))
    # Stored once: a second read of the documents may cut them into other chunks.
    texts = chunks.sequences(docs, tokens, list, buckets, vocabulary=True, room=CHUNK_BYTES).checkpoint()
    words = texts.mapInArrow(_count_words, "bucket int, chunk string, words binary, n binary")
    # Only the answers are stored: the words themselves are not needed again.
    answered = words.repartition(buckets, "bucket").mapInArrow(partial(_answer_words, buckets=buckets), ANSWER).checkpoint()
    statistics, often = (answered.filter(F.col("kind") == kind) for kind in ("statistics", "often"))
    found = {r["what"]: r["n"] for r in statistics.mapInArrow(_word_statistics, "what int, n long").groupBy("what").agg(F.sum("n").alias("n")).collect()}
    *seen, known, total = (found.get(i, 0) for i in range(DISCOUNTED + 4))
    unigrams = Unigrams(np.array(seen), known, total)
    hot = _hot(total, buckets)

    texts = texts.drop("vocabulary")
    answers = answered.filter(F.col("kind") == "words")
    pairs = texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        partial(_ask_pairs, buckets, hot), "bucket int, chunk string, steps binary, word binary, word_n binary, n binary"
    )
    pairs = pairs.repartition(buckets, "bucket").checkpoint()
    often = [r["id"] for r in often.mapInArrow(partial(_frequent_words, hot=hot), "id long").collect()]
    shared = spark.sparkContext.broadcast((unigrams, often))
    sums = pairs.mapInArrow(partial(_pair_statistics, shared=shared), "history long, sums array<double>")
    sums = sums.groupBy("history").agg(*[F.sum(F.col("sums")[i]) for i in range(DISCOUNTED + 3)])
    frequent = {r["history"]: np.array(r[1:]) for r in sums.collect()}
    factors = discounts(frequent.pop(-1, np.zeros(DISCOUNTED + 3)))
    shared = spark.sparkContext.broadcast((unigrams, factors, frequent))
    answers = answers.union(pairs.mapInArrow(partial(_answer_pairs, shared=shared), ANSWER))
    scored = texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        partial(_score, buckets, hot, shared), "doc_id long, trained_on boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The model's score of every document, learnt without a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = score_documents(read_table(spark, folder, "documents"), ~F.coalesce(held_out, F.lit(False)))
    return scored.select("doc_id", (~F.col("trained_on")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

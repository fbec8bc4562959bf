"""Audit how the sources of a corpus differ in their words, by in-mapper stripes.

Each task folds whole documents into stripes: for a language's term, how many documents of each source hold it and how often.  When
a task holds many terms it hands its stripes to the shuffle and starts anew.  Stripes of one term are merged by key, and each merged
stripe states the term's share in every source, so it gives its part of every divergence by itself.

Shares are whole numbers of billionths, with one added, of smoothed counts.  Two shares p and q diverge by (p - q)^2 / (p + q), rounded down.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.texts import ASCII_LOWER, read_table, return_memory

STRIPES_IN_MEMORY = 150_000  # terms a task holds before it hands its stripes over
PIECE_BYTES = 1 << 20  # a longer text is split and counted piece by piece
CELLS = 1 << 20  # shares computed at once
DOCUMENT = 1 << 40  # a source's entry in a stripe counts documents in these steps and occurrences in ones

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in ASCII_LOWER)

STRIPES = pa.schema([
    ("lang", pa.string()), ("term", pa.string()), ("source", pa.list_(pa.string())), ("documents", pa.list_(pa.int64())), ("occurrences", pa.list_(pa.int64())),
])
PARTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def count_terms(text: bytes) -> Counter:
    """How often each run of letters and non-ASCII characters stands in a text, with A-Z lower-cased."""
    spaced, counts, start = text.translate(_LETTERS), Counter(), 0
    while start < len(spaced):
        end = spaced.find(b" ", start + PIECE_BYTES)
        end = len(spaced) if end < 0 else end
        counts.update(spaced[start:end].split())
        start = end
    return counts


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents of a task, given as language, source and text.

    The empty term, which no text holds, has an entry for every document, so that it lists all sources of a language.
    """
    stripes, size = defaultdict(dict), 0

    def hand_over() -> Iterator[pa.RecordBatch]:
        for lang, own in stripes.items():
            terms = list(own)
            for start in range(0, len(terms), 10_000):
                some = terms[start : start + 10_000]
                found = [own[t] for t in some]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(some), pa.string()), pa.array(some, pa.binary()).cast(pa.string()),
                    pa.array([list(s) for s in found], STRIPES.field("source").type),
                    pa.array([[n // DOCUMENT for n in s.values()] for s in found], STRIPES.field("documents").type),
                    pa.array([[n % DOCUMENT for n in s.values()] for s in found], STRIPES.field("occurrences").type),
                ], schema=STRIPES)

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
            own = stripes[lang]
            before = len(own)
            counts = count_terms(text.as_py())
            counts[b""] = 0
            for term, n in counts.items():
                stripe = own.get(term)
                if stripe is None:
                    own[term] = {source: DOCUMENT + n}
                else:
                    stripe[source] = stripe.get(source, 0) + DOCUMENT + n
            size += len(own) - before
            if size >= STRIPES_IN_MEMORY:
                yield from hand_over()
                stripes.clear()
                size = 0
    yield from hand_over()
    return_memory()


def term_stripes(docs: DataFrame, least_documents: int) -> DataFrame:
    """``lang``, ``term`` and ``counts`` (a source and the term's occurrences there) of every term in at least ``least_documents`` documents of its language.

    The empty term lists every source of a language, also those without terms.  NULL in ``lang``, ``source`` or ``text`` counts as ''.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    found = texts.mapInArrow(_fold, "lang string, term string, source array<string>, documents array<bigint>, occurrences array<bigint>")
    entries = found.repartition("lang", "term").select("lang", "term", F.inline(F.arrays_zip("source", "documents", "occurrences")))
    by_source = entries.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
    merged = by_source.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "occurrences")).alias("counts"))
    return merged.filter((F.col("documents") >= least_documents) | (F.col("term") == "")).select("lang", "term", "counts")


def share(count: np.ndarray, total, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)), exact: three digits at a time, so no product leaves 64 bits."""
    rest, whole, result = np.asarray(count, np.int64) + 2, np.asarray(total, np.int64) + 2 * terms, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        result = result * 1000 + digits
    return result + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _emit(sizes: dict[str, tuple], top: int):
    """Turn merged stripes into their parts of all divergences.  ``sizes``: each language's terms, sources and occurrences by source."""

    def block(lang: str, terms: list[str], counts: np.ndarray) -> Iterator[tuple]:
        kept, sources, totals = sizes[lang]
        own = share(counts, totals, kept)
        overall = share(counts.sum(1), totals.sum(), kept)[:, None]
        for a, source in enumerate(sources):
            sums = divergence(own[:, a : a + 1], own).sum(0).tolist()
            yield from ((lang, source, "pair", other, n) for b, (other, n) in enumerate(zip(sources, sums, strict=True)) if b != a)
        above = np.where((counts > 0) & (own > overall), divergence(own, overall), -1)
        by_name = np.array(sorted(range(len(terms)), key=lambda i: terms[i].encode()), np.int64)
        for a, source in enumerate(sources):
            order = by_name[np.argsort(-above[by_name, a], kind="stable")[:top]]
            yield from ((lang, source, "term", terms[i], n) for i, n in zip(order.tolist(), above[order, a].tolist(), strict=True) if n >= 0)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang = defaultdict(list)
            for row in batch.to_pylist():
                by_lang[row["lang"]].append(row)
            for lang, rows in by_lang.items():
                _, sources, _ = sizes[lang]
                column = {s: i for i, s in enumerate(sources)}
                if any(r["term"] == "" for r in rows):  # so that every pair is there, even without terms
                    for a in sources:
                        yield _rows([(lang, a, "pair", b, 0) for b in sources if b != a])
                rows, step = [r for r in rows if r["term"]], max(1, CELLS // len(sources))
                for start in range(0, len(rows), step):
                    some = rows[start : start + step]
                    counts = np.zeros((len(some), len(sources)), np.int64)
                    for i, row in enumerate(some):
                        for entry in row["counts"]:
                            counts[i, column[entry["source"]]] = entry["occurrences"]
                    yield _rows(list(block(lang, [r["term"] for r in some], counts)))

    return emit


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(PARTS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PARTS, strict=True)], schema=PARTS)


def source_divergences(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """How each source of a language differs from the others, and the terms that mark it.

    Part ``pair`` has a row for each other source of the language with the divergence summed over all kept terms; part
    ``term`` has the ``top`` terms whose share in the source lies furthest above their share in the language.  Ranks count from 1,
    ties in the order of the items' bytes.  Terms must stand in ``least_documents`` documents of the language; without any, pairs diverge by 0.

    Repeated rows count each.  An empty table gives no rows.  Other columns play no part.  The tasks share one count per source and language;
    the result has a row for each pair of these, so what is shared stays far smaller than the result.
    """
    stripes = term_stripes(docs, least_documents).checkpoint()
    per_source = stripes.select("lang", "term", F.inline("counts")).groupBy("lang", "source").agg(F.sum("occurrences").alias("n"))
    kept = {r["lang"]: r["count"] for r in stripes.filter(F.col("term") != "").groupBy("lang").count().collect()}
    totals = defaultdict(dict)
    for row in per_source.collect():
        totals[row["lang"]][row["source"]] = row["n"]
    sizes = {lang: (kept.get(lang, 0), sorted(own), np.array([own[s] for s in sorted(own)], np.int64)) for lang, own in totals.items()}
    parts = stripes.mapInArrow(_emit(sizes, top), "lang string, source string, part string, item string, value bigint")
    whole = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return whole.withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= top))


def corpus_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the sources of all documents of a folder."""
    return source_divergences(read_table(spark, folder, "documents"))

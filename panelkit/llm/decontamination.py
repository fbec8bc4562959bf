"""Find passages of test sets in documents with one Aho-Corasick automaton.

A document word counts as hit when it lies in a run of ``WINDOW`` words that also stands in a
test item (a shorter item must stand there whole).  Every such run holds one of the item's phrases of
``SEED`` words that start at multiples of ``SEED``, so the automaton needs only these phrases:
its size is that of the items, not ``WINDOW`` times that.  Each phrase found is then extended in
both directions, word by word.
"""

from __future__ import annotations

from functools import partial

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.texts import ALNUM_LOWER, alnum_words, code_points, per_text, read_table, word_starts
from panelkit.session import scratch_root

WINDOW = 13
SEED = 7  # every window of 2 * SEED - 1 words holds a whole aligned phrase
MAX_AUTOMATON_BYTES = 8 << 20  # of item text in one automaton, some 500 MB in memory


class Automaton:
    """Phrases of some test items, searched for in one pass over a text."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.ids = [item_id for item_id, _ in items]
        self.words = [alnum_words(text) for _, text in items]
        phrases: dict[bytes, list[tuple[int, int]]] = {}
        for i, words in enumerate(self.words):
            step = SEED if len(words) >= WINDOW else max(len(words), 1)
            for at in range(0, len(words) - step + 1, step):
                phrases.setdefault(b" %b " % b" ".join(words[at : at + step]), []).append((i, at))
        self.automaton = ahocorasick.Automaton()
        for phrase, places in phrases.items():
            self.automaton.add_word(phrase.decode("latin-1"), (phrase.count(b" ") - 1, places))
        if phrases:
            self.automaton.make_automaton()
        self.empty = not phrases

    def runs(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(first word, word after the last, item) of each run that stands in an item."""
        if self.empty or not words:
            return []
        joined = b" %b " % b" ".join(words)
        found, spaces, reached = [], None, {}
        for end, (length, places) in self.automaton.iter(joined.decode("latin-1")):
            if spaces is None:
                spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
            first = int(np.searchsorted(spaces, end)) - length
            for item, at in places:
                own = self.words[item]
                if reached.get((item, first - at), -1) > first:
                    continue  # inside a run found before
                lo, hi = first, first + length
                while lo and at - first + lo and own[at - first + lo - 1] == words[lo - 1]:
                    lo -= 1
                while hi < len(words) and at - first + hi < len(own) and own[at - first + hi] == words[hi]:
                    hi += 1
                reached[item, first - at] = hi
                if hi - lo >= min(WINDOW, len(own)):
                    found.append((lo, hi, item))
        return found


def _automaton_parts(benchmark: DataFrame) -> list[list[tuple[str | None, bytes]]]:
    """The test items, in parts of at most ``MAX_AUTOMATON_BYTES`` of text each (or one item)."""
    parts, room = [[]], MAX_AUTOMATON_BYTES
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        text = bytes(text or b"")
        if len(text) > room and parts[-1]:
            parts.append([])
            room = MAX_AUTOMATON_BYTES
        parts[-1].append((item_id, text))
        room -= len(text)
    return parts


FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>, runs array<array<int>>"


def find_contamination(docs: DataFrame, benchmark: DataFrame, result: str = "contamination") -> DataFrame:
    """``docs`` with a struct column ``result``: words, hit words, ids of the items found, hit passages.

    ``runs`` gives the passages in words, ``spans`` in code points of the original text.  A NULL or
    empty text has no words and no hits; an item without words matches nothing; an item without
    an id marks words but is not listed.  A test set above ``MAX_AUTOMATON_BYTES`` is searched for in several
    passes, one automaton each.
    """
    spark, columns = docs.sparkSession, docs.columns
    nothing = F.lit(None).cast("struct<runs:array<array<int>>,items:array<string>>")
    for k, part in enumerate(_automaton_parts(benchmark)):
        if k:  # end the stage, so that a task holds one automaton
            scratch_root(spark)
            docs = docs.checkpoint()
        search = per_text(partial(_search, spark.sparkContext.broadcast(part)), FOUND)
        before = F.struct(f"{result}.runs", f"{result}.items") if k else nothing
        docs = docs.select(*columns, search("text", before).alias(result))
    return docs


def _search(part):
    automaton = Automaton(part.value)

    def one(text: bytes, before: dict | None) -> tuple:
        spaced = text.translate(ALNUM_LOWER)
        words = spaced.split()
        found = automaton.runs(words)
        runs, items = [[lo, hi] for lo, hi, _ in found], {automaton.ids[i] for _, _, i in found} - {None}
        if before:
            runs, items = runs + before["runs"], items.union(before["items"])
        if not runs:
            return len(words), 0, [], [], []
        merged: list[list[int]] = []
        for lo, hi in sorted(runs):
            if merged and lo <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], hi)
            else:
                merged.append([lo, hi])
        starts, ends = word_starts(spaced)
        spans = code_points(text, np.array([(starts[lo], ends[hi - 1]) for lo, hi in merged])).tolist()
        spans = [{"start": a, "end": b} for a, b in spans]
        return len(words), sum(hi - lo for lo, hi in merged), sorted(items), spans, merged

    return one


def is_contaminated(n_words, n_hit):
    """At least a twentieth of the words stand in a test item."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, folder, "benchmark")).select("doc_id", "contamination.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"), "spans",
    )

"""Remove passages that stand more than once in a corpus, found by merging Burrows-Wheeler transforms.

Equal passages must meet without gathering the corpus.  Each window of ``WINDOW`` bytes has an anchor, its ``GRAM`` bytes of
smallest hash, so equal windows have equal anchors.  Neighbouring windows with one anchor form a stretch.  Stretches are
counted first.  Where different stretches share an anchor and the bytes on one side of it, one copy of each is needed: every
chunk of documents sends a Burrows-Wheeler transform of its own, and the transforms of one bucket of anchors are merged.

The merge refines the interleave of all suffixes by ``STEP`` bytes a round, following each transform's own
last-to-first mapping; no suffixes are sorted again.  Neighbours that have not parted after round k share a prefix of k * ``STEP``
bytes, and once that is ``WINDOW`` bytes the intervals left are the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from panelkit.llm import chunks
from panelkit.llm.texts import read_table

WINDOW = 200
GRAM = 32
SIDE = (WINDOW - GRAM) // 2  # every window reaches at least so far from its anchor, to one side or the other
STEP = 40  # bytes by which a round of the merge refines the interleave; 5 times a power of two, and divides WINDOW
CHUNK_BYTES = 4 << 20
ALONE, REPEATED, COMPARED, COMPARED_REPEATED = range(4)  # what is known of a stretch after counting


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


BLOCK = 1 << 15  # windows hashed at a time, so that the numbers stay in the processor's cache


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For some of the bytes, where the anchor of each window starts and the hash of each gram."""
    gram, size, base = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while size < GRAM:  # hashes of twice as many bytes each time
        gram = gram[:-size] * np.uint64(base) + gram[size:]
        size, base = 2 * size, base * base % (1 << 64)
    gram ^= gram >> np.uint64(29)
    gram *= np.uint64(0xBF58476D1CE4E5B9)
    gram ^= gram >> np.uint64(32)
    low = np.uint64(0xFFFFFFFF)
    place = _smallest(gram & ~low | np.arange(len(gram), dtype=np.uint64), WINDOW - GRAM + 1) & low
    return place.astype(np.int64), gram


class Stretches:
    """Runs of windows with the same anchor in texts laid end to end; no window crosses two texts."""

    def __init__(self, data: bytes, lengths: np.ndarray):
        self.data, none = data, np.zeros(0, np.int64)
        self.first = self.last = self.place = none
        self.anchor = np.zeros(0, np.uint64)
        if len(data) < WINDOW:
            return
        ends = np.cumsum(lengths)
        whole = np.zeros(len(data) + 1, np.int32)  # windows that lie in one text
        long = lengths >= WINDOW
        np.add.at(whole, (ends - lengths)[long], 1)
        np.add.at(whole, ends[long] - WINDOW + 1, -1)
        whole, bytes_ = np.cumsum(whole) > 0, np.frombuffer(data, np.uint8)
        found, before = [], -1
        for start in range(0, len(data) - WINDOW + 1, BLOCK):
            place, gram = _anchors(bytes_[start : start + BLOCK + WINDOW - 1])
            # -1 between texts; a stretch starts where the anchor's place changes
            at = np.where(whole[start : start + len(place)], place + start, -1)
            new = np.flatnonzero(at != np.concatenate(([before], at[:-1])))
            found.append((new + start, at[new], gram[place[new]]))
            before = at[-1]
        first, place, anchor = (np.concatenate(x) for x in zip(*found, strict=True))
        last, real = np.append(first[1:], len(data) - WINDOW + 1) - 1, place >= 0
        self.first, self.last, self.place, self.anchor = first[real], last[real], place[real], anchor[real]

    def text(self, i: int) -> bytes:
        return self.data[self.first[i] : self.last[i] + WINDOW]

    def hashes(self) -> np.ndarray:
        """For each stretch, hashes of its whole text, of the anchor with ``SIDE`` bytes before it, and with as many after it.

        A side that the stretch doesn't reach is 0.
        """
        data, found = self.data, np.zeros((len(self.first), 3), np.uint64)
        for i, (a, p, b) in enumerate(zip(self.first.tolist(), self.place.tolist(), (self.last + WINDOW).tolist(), strict=True)):
            found[i] = (
                xxh3_64_intdigest(data[a:b]),
                xxh3_64_intdigest(data[p - SIDE : p + GRAM]) if p - SIDE >= a else 0,
                xxh3_64_intdigest(data[p : p + GRAM + SIDE]) if p + GRAM + SIDE <= b else 0,
            )
        return found.T

    def buckets(self, buckets: int) -> np.ndarray:
        return (self.anchor % np.uint64(buckets)).astype(np.int64)


def transform(texts: list[bytes]) -> np.ndarray:
    """The Burrows-Wheeler transform of some texts: bytes plus 1, and 0 before each text's first byte.

    The ends of the texts come first, in order.
    """
    size = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(size) - 1
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
    symbols[ends] = 0
    rank = symbols + len(texts)
    rank[ends] = np.arange(len(texts))
    n, width, span = len(rank), 1, len(texts) + 257
    while span * span < 1 << 62:  # several bytes fit into one number before anything is sorted
        rank *= span
        rank[:-width] += rank[width:] // span
        width, span = 2 * width, span * span
    while True:
        order = np.argsort(rank, kind="stable")
        place = np.concatenate(([0], np.cumsum(np.diff(rank[order]) != 0)))
        if place[-1] == n - 1:
            return symbols[order - 1]  # the byte before the first text is the last end
        number = np.empty(n, np.int64)
        number[order] = place
        rank = number * (n + 1)
        rank[:-width] += number[width:] + 1
        width *= 2


def _stable_order(values: np.ndarray) -> np.ndarray:
    """A stable sort in passes of 16 bits."""
    order = np.argsort(values.astype(np.uint16), kind="stable")
    return order[np.argsort((values >> 16).astype(np.uint16)[order], kind="stable")] if len(values) and values.max() >> 16 else order


def _numbered(values: np.ndarray) -> np.ndarray:
    """Numbers from 0 for equal values; 0 stays 0."""
    return np.unique(np.append(values, 0), return_inverse=True)[1][:-1]


def repeated_windows(shards: list[np.ndarray]) -> list[np.ndarray]:
    """Merge transforms: for each shard, whether each window of its texts, in order, stands elsewhere in any of them."""
    symbols = np.concatenate(shards).astype(np.uint16)
    back, ends, at = np.empty(len(symbols), np.int64), [], 0
    for shard in shards:
        back[at + np.argsort(shard.astype(np.uint16), kind="stable")] = at + np.arange(len(shard))
        ends.append(at + np.arange(np.count_nonzero(shard == 0)))
        at += len(shard)
    # Number the STEP bytes before each suffix, 0 if its text starts within them, and where they start.
    before, leap = symbols.astype(np.int64), back
    for power in range(1, 5):  # five bytes fit into one number
        more = symbols[leap].astype(np.int64)
        before, leap = np.where((before > 0) & (more > 0), before + more * 257**power, 0), back[leap]
    before, size = _numbered(before), 5
    while size < STEP:
        more = before[leap]
        before = _numbered(np.where((before > 0) & (more > 0), more * (len(symbols) + 1) + before, 0))
        leap, size = leap[leap], 2 * size
    order, block = np.arange(len(symbols)), np.zeros(len(symbols), np.int64)
    for _ in range(WINDOW // STEP):
        symbol = before[order]
        inside = np.flatnonzero(symbol)
        inside = inside[_stable_order(symbol[inside])]
        order, block, symbol = leap[order[inside]], block[inside], symbol[inside]
        parted = np.concatenate(([True], (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1]), [True]))[: len(order) + 1]
        shared = ~(parted[:-1] & parted[1:]) if len(order) else np.zeros(0, bool)  # a suffix alone in its interval stays alone
        block = np.cumsum(parted[:-1])[shared] if len(order) else block
        order = order[shared]
    # Follow each text from its end to its start to find where the suffixes stand.
    text_end, found = np.concatenate(ends), np.zeros(len(symbols), bool)
    found[order] = True
    here, owner, steps = text_end, np.arange(len(text_end)), []
    while len(here):
        steps.append((owner, found[here]))
        go = symbols[here] > 0
        here, owner = back[here[go]], owner[go]
    owner, hit = (np.concatenate(x) for x in zip(*steps, strict=True))
    distance = np.repeat(np.arange(len(steps)), [len(o) for o, _ in steps])
    size = np.bincount(owner, minlength=len(text_end)) - 1
    windows = np.maximum(size - WINDOW + 1, 0)
    far = distance >= WINDOW
    result = np.zeros(windows.sum(), bool)
    result[(np.cumsum(windows) - windows + size)[owner[far]] - distance[far]] = hit[far]
    return np.split(result, np.cumsum([windows[e].sum() for e in np.split(np.arange(len(windows)), np.cumsum([len(e) for e in ends])[:-1])])[:-1])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list, np.ndarray, bytes]]:
    for c in chunks.read_chunks(batches, lambda text: [text], CHUNK_BYTES):
        texts = [c.vocabulary[i] for i in c.items.tolist()]
        yield c.key, c.rows, np.array([len(t) for t in texts], np.int64), b"".join(texts)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, rows, lengths, data in _read(batches):
        yield chunks.rows_to_batch(
            [(key, rows, chunks.pack(lengths), zstandard.compress(data, 1))], ["chunk", "rows", "lengths", "data"],
            [pa.string(), pa.list_(pa.int64()), pa.binary(), pa.binary()],
        )


HASHES = ["whole", "before", "after"]


def _ask_counts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for key, _, lengths, data in _read(batches):
        s = Stretches(data, lengths)
        hashes = s.hashes()
        rows = [(b, key, *(h[own].tobytes() for h in hashes)) for b, own in chunks.by_bucket(s.buckets(buckets))]
        yield chunks.rows_to_batch(rows, ["bucket", "chunk", *HASHES], [pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.binary()])


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """The rows of each bucket of a partition, in the order of their chunks."""
    found: dict[int, list[dict]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            found.setdefault(row["bucket"], []).append(row)
    for bucket in list(found):
        yield bucket, sorted(found.pop(bucket), key=lambda r: r["chunk"])


ANSWER = "chunk string, kind string, bucket int, value binary"


def _answers(kind: str, bucket: int, rows: list[dict], values: list[bytes]) -> pa.RecordBatch:
    table = [(r["chunk"], kind, bucket, v) for r, v in zip(rows, values, strict=True)]
    return chunks.rows_to_batch(table, ["chunk", "kind", "bucket", "value"], [pa.string(), pa.string(), pa.int32(), pa.binary()])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is known of each stretch; of equal ones that must be compared with others, the first is sent."""
    for bucket, rows in _by_bucket(batches):
        whole, *sides = (np.concatenate([np.frombuffer(r[c], np.uint64) for r in rows]) for c in HASHES)
        _, first, kind, copies = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
        compare = np.zeros(len(first), bool)
        for side in sides:  # only different stretches that agree on one side of an anchor can share a window
            _, group, size = np.unique(side[first], return_inverse=True, return_counts=True)
            compare |= (size[group] > 1) & (side[first] > 0)
        state = np.where(copies[kind] > 1, REPEATED, ALONE).astype(np.uint8)
        state[first[compare]] += COMPARED
        yield _answers("count", bucket, rows, [s.tobytes() for s in np.split(state, np.cumsum([len(r["whole"]) // 8 for r in rows])[:-1])])


def _known(text: dict, answers: list[dict], buckets: int) -> tuple[Stretches, np.ndarray, np.ndarray, np.ndarray]:
    lengths = chunks.unpack(text["lengths"])
    s = Stretches(zstandard.decompress(text["data"]), lengths)
    bucket, state = s.buckets(buckets), np.zeros(len(s.first), np.uint8)
    for own, row in chunks.in_item_order(bucket, {r["bucket"]: r for r in answers if r["kind"] == "count"}):
        state[own] = np.frombuffer(row["value"], np.uint8)
    return s, bucket, state, lengths


def _send_transforms(buckets: int, texts: pa.Table, answers: pa.Table) -> pa.Table:
    text = chunks.the_only(texts)
    s, bucket, state, _ = _known(text, answers.to_pylist(), buckets)
    sent = np.flatnonzero(state >= COMPARED)
    rows = [(b, text["chunk"], chunks.pack(transform([s.text(i) for i in sent[own].tolist()]))) for b, own in chunks.by_bucket(bucket[sent])]
    return pa.Table.from_batches([chunks.rows_to_batch(rows, ["bucket", "chunk", "transform"], [pa.int32(), pa.string(), pa.binary()])])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket, rows in _by_bucket(batches):
        found = repeated_windows([chunks.unpack(r["transform"]) for r in rows])
        yield _answers("merge", bucket, rows, [np.packbits(f).tobytes() for f in found])


def _remove(buckets: int, texts: pa.Table, answers: pa.Table) -> pa.Table:
    text, answers = chunks.the_only(texts), answers.to_pylist()
    s, bucket, state, lengths = _known(text, answers, buckets)
    # Each repeated window adds one from its first byte to its last.
    change = np.zeros(len(s.data) + 1, np.int32)
    whole = np.flatnonzero((state == REPEATED) | (state == COMPARED_REPEATED))
    np.add.at(change, s.first[whole], 1)
    np.add.at(change, s.last[whole] + WINDOW, -1)
    sent = np.flatnonzero(state >= COMPARED)
    for own, row in chunks.in_item_order(bucket[sent], {r["bucket"]: r for r in answers if r["kind"] == "merge"}):
        size = s.last[sent[own]] - s.first[sent[own]] + 1
        starts = np.repeat(s.first[sent[own]] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        starts = starts[np.unpackbits(np.frombuffer(row["value"], np.uint8), count=len(starts)).astype(bool)]
        np.add.at(change, starts, 1)
        np.add.at(change, starts + WINDOW, -1)
    covered, data, kept, spans, at = np.cumsum(change[:-1]) > 0, np.frombuffer(s.data, np.uint8), [], [], 0
    for n in lengths.tolist():
        own = covered[at : at + n]
        edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
        kept.append(data[at : at + n][~own].tobytes())
        at += n
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table({"doc_id": pa.array(text["rows"], pa.int64()), "n_bytes": pa.array(lengths), "kept": pa.array(kept, pa.binary()), "removed": pa.array(spans, span)})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, the bytes ``kept`` and the byte spans ``removed`` of each text.

    A byte goes if it lies in a string of ``WINDOW`` bytes that also starts elsewhere, in the same text or another, by the texts as
    they came; so of repeated passages no copy stays.  A NULL text is empty.  ``docs`` must be a stored table (see ``chunks``).
    """
    buckets = chunks.bucket_count(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("binary"))
    texts = docs.mapInArrow(_texts, "chunk string, rows array<long>, lengths binary, data binary").groupBy("chunk")
    counts = docs.mapInArrow(partial(_ask_counts, buckets=buckets), "bucket int, chunk string, whole binary, before binary, after binary")
    counts = counts.repartition(buckets, "bucket").mapInArrow(_count, ANSWER)
    transforms = texts.cogroup(counts.groupBy("chunk")).applyInArrow(partial(_send_transforms, buckets), "bucket int, chunk string, transform binary")
    merged = transforms.repartition(buckets, "bucket").mapInArrow(_merge, ANSWER)
    return texts.cogroup(counts.union(merged).groupBy("chunk")).applyInArrow(
        partial(_remove, buckets), "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>"
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats, with a digest of the rest."""
    spans = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", spans.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )

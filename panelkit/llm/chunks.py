"""Look up every distinct item of a corpus once, and bring the answers back to where the items stand.

Tasks read texts in chunks.  A chunk sends each of its distinct items once, packed by bucket, to the partition that answers for
that bucket, and keeps its texts as a sequence of item numbers.  The answers then meet the sequence again.  So what is
shuffled grows with the distinct items of a chunk, no item is hot, and no task holds more than some chunks' items.

Where the texts are read once for the items and once for the sequences, both reads must see the same rows in
the same order; a chunk's key holds a checksum, so other input fails instead of giving wrong answers.  Sequences stored with their
vocabulary need no second read.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from panelkit.llm.texts import return_memory

CHUNK_BYTES = 4 << 20


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, byte plane by byte plane."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    width, planes = data[0], np.frombuffer(zstandard.decompress(data[1:]), np.uint8)
    values = np.zeros((len(planes) // width, 8), np.uint8)
    values[:, :width] = planes.reshape(width, -1).T
    return values.view("<i8").reshape(-1)


def pack_words(words: list[bytes]) -> bytes:
    lengths = pack(np.fromiter(map(len, words), np.int64, len(words)))
    return len(lengths).to_bytes(4, "little") + lengths + zstandard.compress(b"".join(words), 1)


def unpack_words(data: bytes) -> list[bytes]:
    n = int.from_bytes(data[:4], "little")
    ends, text = np.cumsum(unpack(data[4 : 4 + n])).tolist(), zstandard.decompress(data[4 + n :])
    return [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class _Numbers(dict):
    def __missing__(self, item):
        self[item] = number = len(self)
        return number


@dataclass
class Chunk:
    key: str
    rows: list  # the documents' first column
    lengths: np.ndarray  # items of each document
    items: np.ndarray  # their numbers, document by document
    vocabulary: list  # the distinct items, by number


def read_chunks(batches: Iterator[pa.RecordBatch], split: Callable[[bytes], list], room: int | None = None) -> Iterator[Chunk]:
    """Chunks of the documents of a task, given as what identifies each one and its UTF-8 text."""
    index = 0
    return_memory()

    def rows():
        for batch in batches:
            yield from zip(batch.column(0).to_pylist(), batch.column(1), strict=True)

    ids, parts, numbers, size, check = [], [], _Numbers(), 0, 0

    def chunk() -> Chunk:
        lengths = np.array([len(p) for p in parts], np.int64)
        key = f"{TaskContext.get().partitionId()}-{index}-{check:08x}-{len(ids)}"
        return Chunk(key, ids, lengths, np.concatenate(parts), list(numbers))

    for doc_id, text in rows():
        text = text.as_py() or b""
        items = split(text)
        parts.append(np.fromiter(map(numbers.__getitem__, items), np.int32, len(items)))
        ids.append(doc_id)
        size, check = size + len(text), zlib.crc32(text, check)
        if size >= (room or CHUNK_BYTES):
            yield chunk()
            ids, parts, numbers, size, check, index = [], [], _Numbers(), 0, 0, index + 1
    if ids:
        yield chunk()
    return_memory()


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def buckets_of(words: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets


def by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the numbers of its items, in order."""
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]), strict=len(found) > 0)


def rows_to_batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def sequences(
    docs: DataFrame, split: Callable[[bytes], list], to_bytes: Callable[[list], list[bytes]], buckets: int, vocabulary: bool = False, room: int | None = None
) -> DataFrame:
    """One row per chunk: its documents as item numbers, the bucket of each distinct item, and with ``vocabulary`` the items."""
    row_type = docs.schema[0].dataType

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for c in read_chunks(batches, split, room):
            words = to_bytes(c.vocabulary)
            row = (c.key, c.rows, pack(c.lengths), pack(c.items), pack(buckets_of(words, buckets)), pack_words(words) if vocabulary else None)
            yield rows_to_batch(
                [row], ["chunk", "rows", "lengths", "items", "buckets", "vocabulary"],
                [pa.string(), pa.list_(to_arrow_type(row_type)), *[pa.binary()] * 4],
            )

    schema = f"chunk string, rows array<{row_type.simpleString()}>, lengths binary, items binary, buckets binary, vocabulary binary"
    found = docs.mapInArrow(read, schema)
    return found if vocabulary else found.drop("vocabulary")


def the_only(texts: pa.Table) -> dict:
    """The sequence row of a chunk."""
    if texts.num_rows != 1:
        raise ValueError("the documents changed between two reads; store them first")
    return texts.to_pylist()[0]


def in_item_order(buckets: np.ndarray, answered: dict[int, object]) -> list[tuple[np.ndarray, object]]:
    """Each answer with the numbers of the items it is for; every bucket of the chunk must have answered."""
    found = list(by_bucket(buckets)) if len(buckets) else []
    missing = {b for b, _ in found} ^ set(answered)
    if missing:
        raise ValueError("the documents changed between two reads; store them first")
    return [(numbers, answered[b]) for b, numbers in found]

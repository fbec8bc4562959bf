"""Token files: the ids of many documents in one array, with document boundaries in near-minimal space.

A file holds the ids one after another, two bytes each where the vocabulary allows, then the ends of its documents and their doc_ids as
Elias-Fano sequences: about two bits a document plus the logarithm of its mean length.  A select structure finds one document without reading the
other boundaries, so a loader can map the file and jump.

Files are written by Spark tasks into a shared folder, each under a name of its own attempt; only those that the stored index lists
count, so a repeated or lost task leaves no trace in the result.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.texts import read_table, return_memory
from panelkit.session import new_scratch_folder

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SAMPLE = 256  # every so many documents, the place of a boundary is stored
BATCH_BYTES = 4 << 20  # text encoded, or ids read, at once
KNOWN_PIECES = 1_000_000  # pieces of text whose ids a worker remembers

_MAGIC = b"TOKENS01"
_FOOTER = "<8sBQQQQq"  # magic, bytes an id, ids, documents, documents with a NULL id, bytes of the boundaries, first doc_id


class EliasFano:
    """A sequence of ascending numbers: their low bits side by side, their high bits as gaps between ones."""

    _HEAD = "<QBQ"

    def __init__(self, data: bytes | memoryview):
        self.length, self.low, high = struct.unpack_from(self._HEAD, data)
        data = np.frombuffer(data, np.uint8, offset=struct.calcsize(self._HEAD))
        lows = (self.length * self.low + 7) // 8
        self._lows, self._highs = data[:lows], data[lows : lows + high]
        self._samples = data[lows + high :].view("<u8") if data[lows + high :].flags.aligned else np.frombuffer(data[lows + high :].tobytes(), "<u8")

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        high = np.packbits(high, bitorder="little").tobytes()
        return b"".join((
            struct.pack(cls._HEAD, n, low, len(high)), np.packbits(bits.astype(np.uint8).reshape(-1), bitorder="little").tobytes(), high, ones[::SAMPLE].astype("<u8").tobytes(),
        ))

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, i: int) -> int:
        """The i-th number: select its one from the nearest stored place on, and add the low bits."""
        if not 0 <= i < self.length:
            raise IndexError(i)
        start, left = int(self._samples[i // SAMPLE]), i % SAMPLE
        byte, place = start // 8, None
        skip = start % 8
        while place is None:
            ones = np.flatnonzero(np.unpackbits(self._highs[byte : byte + 64], bitorder="little")[skip:]) + skip
            if left < len(ones):
                place = byte * 8 + int(ones[left])
            left, byte, skip = left - len(ones), byte + 64, 0
        first = i * self.low
        bits = np.unpackbits(self._lows[first // 8 : (first + self.low + 7) // 8], bitorder="little")[first % 8 :][: self.low]
        return (place - i) << self.low | sum(int(b) << k for k, b in enumerate(bits))

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self._highs, bitorder="little"))
        bits = np.unpackbits(self._lows, bitorder="little")[: self.length * self.low].reshape(self.length, self.low)
        lows = (bits.astype(np.uint64) << np.arange(self.low, dtype=np.uint64)).sum(1, dtype=np.uint64)
        return ((ones - np.arange(self.length)).astype(np.uint64) << np.uint64(self.low)) | lows


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """A shared folder as Hadoop names it, for any store that Arrow reaches."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        store, path = _open(path)
        self._file = store.open_input_file(path)
        size, foot = self._file.size(), struct.calcsize(_FOOTER)
        magic, self.width, self.n_ids, self.n_documents, self.n_null, ends, self.first_id = struct.unpack(_FOOTER, self._file.read_at(foot, size - foot))
        if magic != _MAGIC:
            raise ValueError(f"{path} is no token file")
        at = self.n_ids * self.width
        self.ends = EliasFano(self._file.read_at(ends, at))
        self._doc_ids = EliasFano(self._file.read_at(size - foot - at - ends, at + ends))

    def doc_id(self, i: int) -> int | None:
        return None if i < self.n_null else self.first_id + self._doc_ids[i - self.n_null]

    def bounds(self, i: int) -> tuple[int, int]:
        return self.ends[i - 1] if i else 0, self.ends[i]

    def ids(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at((end - start) * self.width, start * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        return self.ids(*self.bounds(i))

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's doc_id, start and ids, some megabytes at a time."""
        ends = self.ends.all().astype(np.int64)
        starts = np.concatenate(([0], ends[:-1]))
        doc_ids = [None] * self.n_null + [self.first_id + i for i in self._doc_ids.all().tolist()]
        a = 0
        while a < len(ends):
            b = max(a + 1, int(np.searchsorted(ends, starts[a] + BATCH_BYTES // self.width, "right")))
            some = self.ids(int(starts[a]), int(ends[b - 1]))
            for i in range(a, b):
                yield doc_ids[i], int(starts[i]), some[starts[i] - starts[a] : ends[i] - starts[a]]
            a = b

    def close(self) -> None:
        self._file.close()


# White space that may begin a piece, and bytes after which it surely does: those that start no further white space.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SOLID = ~_SPACE
_SOLID[0x80:0xC0] = _SOLID[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?")] = True
_ALNUM = np.array([b < 0x80 and chr(b).isalnum() for b in range(256)])


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Places where byte-level pre-tokenization surely cuts: before white space that precedes something else, and before a mark after a letter or digit."""
    cut = np.zeros(len(data), bool)
    cut[:-1] = _SPACE[data[:-1]] & _SOLID[data[1:]]
    cut[1:] |= _MARK[data[1:]] & _ALNUM[data[:-1]]
    return cut


class PieceEncoder:
    """Encodes texts with a tokenizer of the tokenizers library, each distinct piece of text once."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True  # what looks like a special token is ordinary text
        self.width, self._code = (2, "H") if self._tokenizer.get_vocab_size() <= 1 << 16 else (4, "I")
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        if not len(data):
            return np.zeros(0, f"<u{self.width}"), np.zeros(len(texts), np.int64)
        cut = piece_starts(data)
        cut[ends - 1] &= ~_SPACE[data[ends - 1]]  # nothing follows the last byte of a text
        cut[0] = True
        cut[ends[ends < len(data)]] = True
        starts = np.flatnonzero(cut)
        offsets = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        words = self._ids(pieces.dictionary.to_pylist())
        sizes = np.fromiter(map(len, words), np.int64, len(words)) // self.width
        flat, first = np.frombuffer(b"".join(words), f"<u{self.width}"), np.cumsum(sizes) - sizes
        piece = pieces.indices.to_numpy()
        length = sizes[piece]
        before = np.concatenate(([0], np.cumsum(length)))
        ids = flat[np.repeat(first[piece] - before[:-1], length) + np.arange(before[-1])]
        return ids, np.diff(before[np.searchsorted(starts, ends)], prepend=0)

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        new = [p for p in pieces if p not in self._known]
        if new:
            if len(self._known) + len(new) > KNOWN_PIECES:
                self._known.clear()
                new = pieces
            found = self._tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
            self._known.update((p, array(self._code, e.ids).tobytes()) for p, e in zip(new, found, strict=True))
        return [self._known[p] for p in pieces]


@lru_cache(1)
def _encoder(tokenizer: str) -> PieceEncoder:
    """Kept by the worker from task to task, with the pieces it knows."""
    return PieceEncoder(tokenizer)


def _batches(rows: pa.RecordBatch) -> Iterator[tuple[list, list[bytes]]]:
    doc_ids, texts, size = [], [], 0
    for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
        doc_ids.append(doc_id)
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= BATCH_BYTES:
            yield doc_ids, texts
            doc_ids, texts, size = [], [], 0
    if texts:
        yield doc_ids, texts


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the documents in ascending order of doc_id; return the stored index of the files: ``file``, ``path``, ``n_documents`` and ``n_ids``.

    ``tokenizer`` is the JSON text of a byte-level tokenizer.  Every document ends with ``end_id``; a NULL or empty text has that id alone.  A NULL doc_id comes first;
    repeated rows are written each.  An empty table gives no file.  Other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get(), _encoder(shared.value)
        name = f"{folder}/{task.partitionId():08d}-{task.taskAttemptId()}.tokens"
        out, doc_ids, lengths = None, [], []
        for rows in batches:
            for some, texts in _batches(rows):
                if out is None:
                    store, path = _open(name)
                    store.create_dir(os.path.dirname(path))
                    out = store.open_output_stream(path)
                ids, sizes = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                out.write(ids.tobytes())
                doc_ids.extend(some)
                lengths.append(sizes + 1)
        if out is None:
            return
        ends, known = np.cumsum(np.concatenate(lengths)), [i for i in doc_ids if i is not None]
        boundaries, first = EliasFano.encode(ends), known[0] if known else 0
        out.write(boundaries + EliasFano.encode(np.array([i - first for i in known], np.uint64)))
        out.write(struct.pack(_FOOTER, _MAGIC, encoder.width, int(ends[-1]), len(doc_ids), len(doc_ids) - len(known), len(boundaries), first))
        out.close()
        return_memory()
        yield pa.RecordBatch.from_pydict({"file": [task.partitionId()], "path": [name], "n_documents": [len(doc_ids)], "n_ids": [int(ends[-1])]})

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return texts.mapInArrow(write, "file bigint, path string, n_documents bigint, n_ids bigint").checkpoint()


def read_token_files(index: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (the ids of all documents before it) and ``ids`` (little-endian, 32 bits each) of every document in the files of an index."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    files = index.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            tokens, rows, size = TokenFile(row["path"]), [], 0
            for doc_id, start, ids in tokens.documents():
                rows.append((doc_id, row["before"] + start, ids.astype("<u4").tobytes()))
                size += len(rows[-1][2])
                if size >= BATCH_BYTES:
                    yield _result(rows)
                    rows, size = [], 0
            yield _result(rows)
            tokens.close()
        return_memory()

    return files.repartition("path").mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def _result(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["doc_id", "start", "ids"])


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents of a folder as token files and read them back; the vocabulary lies in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as text:
        index = write_token_files(read_table(spark, folder, "documents"), text.read(), new_scratch_folder(spark, "token-files"))
    return read_token_files(index).select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

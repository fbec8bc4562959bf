"""Shared text helpers: word splitting on UTF-8 bytes and per-document Arrow functions.

Texts travel as UTF-8 bytes.  Every ASCII byte stands for itself in UTF-8, so splitting and
lower-casing ASCII bytes never cuts a character and keeps byte offsets.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
ASCII_LOWER = bytes.maketrans(_UPPER, _LOWER)
_WORD = set((string.digits + string.ascii_lowercase).encode()) | set(range(0x80, 0x100))
ALNUM_LOWER = bytes(b if b in _WORD else 0x20 for b in ASCII_LOWER)

RESULT_BYTES = 2 << 20  # text after which results are handed back, so that a batch of long texts needn't be held twice


def return_memory() -> None:
    """Give back what Arrow keeps for later use: Python workers live on, and would hold the peak of every task they ever ran."""
    pa.default_memory_pool().release_unused()


def lower_words(data: bytes) -> list[bytes]:
    """White-space separated words with A-Z lower-cased."""
    return data.translate(ASCII_LOWER).split()


def alnum_words(data: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters with A-Z lower-cased."""
    return data.translate(ALNUM_LOWER).split()


def word_starts(spaced: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of the words in text whose separators are all spaces."""
    inside = np.concatenate(([False], np.frombuffer(spaced, np.uint8) != 0x20, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def code_points(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Code-point offsets of byte offsets into UTF-8 text."""
    leads = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    return np.concatenate(([0], np.cumsum(leads)))[offsets]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def per_text(make: Callable[[], Callable[..., tuple]], schema: str) -> Callable[..., Column]:
    """A column function: ``make()`` runs once per task, and its result maps each text to a row of ``schema``.

    A NULL text counts as empty.  Columns given after the text are passed on as further
    arguments.  The result is one struct column, so every other column of the DataFrame stays
    untouched whatever its name.
    """
    fields = T.StructType.fromDDL(schema)

    @F.arrow_udf(fields)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from pyspark.sql.pandas.types import to_arrow_type

        return_memory()
        types, one = [to_arrow_type(f.dataType) for f in fields], make()

        def results(rows: list[tuple]) -> pa.StructArray:
            return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=fields.names)

        for batch in batches:
            text, *more = batch.flatten()
            rows, size = [], 0
            for value, *rest in zip(text, *more, strict=True):
                value = value.as_py() or b""
                rows.append(one(value, *(m.as_py() for m in rest)))
                size += len(value)
                if size >= RESULT_BYTES:
                    yield results(rows)
                    rows, size = [], 0
            if rows:
                yield results(rows)
        return_memory()

    def column(text: Column | str, *more: Column) -> Column:
        text = F.col(text) if isinstance(text, str) else text
        return apply(F.struct(text.cast("binary").alias("_0"), *(m.alias(f"_{i}") for i, m in enumerate(more, 1))))

    return column


def with_struct(docs: DataFrame, value: Column, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` beside the fields of the struct column ``value``."""
    return docs.select(*keep, value.alias("_value")).select(*keep, "_value.*")

"""Byte-level byte-pair encoding of a corpus: every distinct pre-token is encoded once.

Pre-tokens with their places stay in their chunk of documents; the distinct ones are shuffled by word, encoded, and sent back
(see ``chunks``).  Decoding looks ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import chunks
from panelkit.llm.texts import per_text, read_table, return_memory

# Splits a text into the pieces that are encoded on their own, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of base-64 tokens with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def _split():
    pattern = regex.compile(PATTERN)
    return lambda text: pattern.findall(text.decode())


def _encoded(words: list[str]) -> list[bytes]:
    return [w.encode() for w in words]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids``: the token ids of each text as little-endian unsigned 32-bit integers.

    Strings that look like special tokens are ordinary text.  NULL and empty texts have no tokens; repeated rows are encoded each.
    """
    spark = docs.sparkSession
    docs, buckets, shared = docs.select("doc_id", F.col("text").cast("binary")), chunks.bucket_count(docs.sparkSession), spark.sparkContext.broadcast(ranks)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for c in chunks.read_chunks(batches, _split()):
            words = _encoded(c.vocabulary)
            rows = [(b, c.key, chunks.pack_words([words[i] for i in own.tolist()])) for b, own in chunks.by_bucket(chunks.buckets_of(words, buckets))]
            yield chunks.rows_to_batch(rows, ["bucket", "chunk", "words"], [pa.int32(), pa.string(), pa.binary()])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                words = chunks.unpack_words(row["words"])
                for w in words:
                    if w not in known:
                        known[w] = encoding.encode_ordinary(w.decode())
                ids = [known[w] for w in words]
                flat = np.array([i for own in ids for i in own], np.int64)
                rows.append((row["bucket"], row["chunk"], chunks.pack(np.array([len(i) for i in ids])), chunks.pack(flat)))
            yield chunks.rows_to_batch(rows, ["bucket", "chunk", "sizes", "ids"], [pa.int32(), pa.string(), pa.binary(), pa.binary()])

    answers = docs.mapInArrow(distinct, "bucket int, chunk string, words binary").repartition(buckets, "bucket")
    answers = answers.mapInArrow(encode, "bucket int, chunk string, sizes binary, ids binary")
    texts = chunks.sequences(docs, _split(), _encoded, buckets)
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_reassemble, "doc_id long, ids binary")


def _reassemble(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Put the ids of each document's pre-tokens in their places."""
    return_memory()
    text = chunks.the_only(texts)
    answered = {r["bucket"]: r for r in answers.to_pylist()}
    bucket, items, lengths = (chunks.unpack(text[c]) for c in ("buckets", "items", "lengths"))
    size, start, flat, at = np.zeros(len(bucket), np.int64), np.zeros(len(bucket), np.int64), [], 0
    for numbers, row in chunks.in_item_order(bucket, answered):
        size[numbers] = sizes = chunks.unpack(row["sizes"])
        start[numbers] = at + np.cumsum(sizes) - sizes
        flat.append(chunks.unpack(row["ids"]).astype("<u4"))
        at += len(flat[-1])
    flat = np.concatenate(flat) if flat else np.zeros(0, "<u4")
    ends = np.concatenate(([0], np.cumsum(lengths))).tolist()
    ids = []
    for a, b in zip(ends, ends[1:], strict=False):
        own = items[a:b]
        sizes = size[own]
        first = np.repeat(start[own] - (np.cumsum(sizes) - sizes), sizes)
        ids.append(flat[first + np.arange(len(first))].tobytes())
    return pa.table({"doc_id": pa.array(text["rows"], pa.int64()), "ids": pa.array(ids, pa.binary())})


def decode(ids, ranks: dict[bytes, int], spark: SparkSession):
    """The bytes that a column of encoded ids stands for."""
    return per_text(partial(_decode, spark.sparkContext.broadcast(ranks)), "bytes binary")(ids)["bytes"]


def _decode(shared):
    token_bytes = {rank: token for token, rank in shared.value.items()}
    return lambda ids: (b"".join(map(token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())),)


def encoded_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token counts with digests of the ids and of what they decode to."""
    encoded = encode_documents(docs, ranks)
    return encoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks, docs.sparkSession), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; the vocabulary lies in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return encoded_digests(read_table(spark, folder, "documents"), ranks)

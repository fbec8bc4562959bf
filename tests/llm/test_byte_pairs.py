import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from panelkit.llm import byte_pairs, chunks


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))


@pytest.mark.parametrize("room", [16 << 20, 40])
def test_equals_encoding_each_text_alone_and_decodes_to_it(spark, documents, odd_texts, scratch, monkeypatch, ranks, room):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", room)
    rows = odd_texts + [(20, "It's  a\n\n  test'll <|endoftext|> ½ 𝒳 \u0000 x\ty 123 4567!!! "), (21, "'s's ''s"), (22, "  "), (23, "é" * 700)]
    documents(rows).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    encoded = byte_pairs.encode_documents(docs, ranks)
    found = encoded.select("doc_id", "ids", byte_pairs.decode(F.col("ids"), ranks, spark).alias("text")).collect()
    encoding = tiktoken.Encoding("t", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = sorted((str(i), tuple(encoding.encode_ordinary(t or "")), t or "") for i, t in rows)
    assert sorted((str(r.doc_id), tuple(np.frombuffer(r.ids, "<u4").tolist()), r.text.decode()) for r in found) == expected


def test_packing_round_trip():
    for values in ([], [0], [1, 255, 256, 1 << 40], list(range(1000))):
        assert chunks.unpack(chunks.pack(np.array(values, np.int64))).tolist() == values
    for words in ([], [b""], [b"a", b"", "é".encode()]):
        assert chunks.unpack_words(chunks.pack_words(words)) == words

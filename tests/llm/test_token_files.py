"""Token files: exact round trips, random access and the same ids as the tokenizer gives for whole texts."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelkit.llm import token_files
from panelkit.llm.token_files import EliasFano, TokenFile

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(PATH)
    found.encode_special_tokens = True
    return found


@pytest.fixture(scope="module")
def encoder():
    with open(PATH, encoding="utf-8") as text:
        return token_files.PieceEncoder(text.read())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2**63), max_size=700))
def test_sequences_return_every_number(values):
    values = np.sort(np.array(values, np.uint64))
    sequence = EliasFano(EliasFano.encode(values))
    assert len(sequence) == len(values) and sequence.all().tolist() == values.tolist()
    assert [sequence[i] for i in range(0, len(values), 7)] == values[::7].tolist()


def test_select_finds_numbers_across_long_gaps():
    values = np.sort(np.concatenate([np.arange(1000), np.full(600, 5000), np.arange(10**6, 10**6 + 900, 3)]).astype(np.uint64))
    sequence = EliasFano(EliasFano.encode(values))
    assert [sequence[i] for i in range(len(values))] == values.tolist()
    with pytest.raises(IndexError):
        sequence[len(values)]


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert len(EliasFano.encode(ends)) * 8 / len(ends) < 2 + np.log2(1000) + 1


ODD = st.text(alphabet=st.sampled_from("ab Z9.,!'s\n\t\r\x1c\x85\xa0 　éàß日,-<|>"), max_size=30)


@settings(max_examples=400, deadline=None)
@given(st.lists(ODD | st.text(max_size=12), max_size=6))
def test_pieces_encode_as_whole_texts_do(encoder, tokenizer, texts):
    ids, sizes = encoder.encode([t.encode() for t in texts])
    parts = np.split(ids, np.cumsum(sizes)[:-1]) if texts else []
    assert [p.tolist() for p in parts] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_a_full_memory_of_pieces_starts_anew(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_PIECES", 3)
    with open(PATH, encoding="utf-8") as text:
        small = token_files.PieceEncoder(text.read())
    for words in ("one two three", "two three four five", "one five"):
        assert small.encode([words.encode()])[0].tolist() == tokenizer.encode(words).ids


def test_round_trip_in_order_of_ids(spark, documents, odd_texts, tokenizer, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BATCH_BYTES", 20_000)
    rows = [*odd_texts, (-5, "negative <|endoftext|>"), *((i, f"document {i}") for i in range(100, 400))]
    with open(PATH, encoding="utf-8") as text:
        index = token_files.write_token_files(documents(rows), text.read(), f"{scratch}/tokens")
    found = sorted(token_files.read_token_files(index).collect(), key=lambda r: r.start)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in found]
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    assert [r.doc_id for r in found] == [r[0] for r in order]
    assert ids == [[*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, token_files.END_ID] for r in order]
    assert [r.start for r in found] == [0, *np.cumsum([len(i) for i in ids])[:-1]]

    at = 0
    for file in index.orderBy("file").collect():
        tokens = TokenFile(file.path)
        for i in range(0, file.n_documents, 3):
            assert tokens.doc_id(i) == found[at + i].doc_id and tokens.document(i).tolist() == ids[at + i]
        at += file.n_documents
        tokens.close()


def test_empty_table_writes_no_file(spark, documents, scratch):
    with open(PATH, encoding="utf-8") as text:
        index = token_files.write_token_files(documents([(1, "a")]).limit(0), text.read(), f"{scratch}/tokens")
    assert index.count() == 0 and token_files.read_token_files(index).count() == 0

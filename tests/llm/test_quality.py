import math
import random
from collections import Counter

import numpy as np
import pytest

from panelkit.llm.quality import codes, judge, kneser_ney, log_perplexity, repeated_words, train


def test_measures_and_bands(documents, odd_texts):
    rng = random.Random(1)
    syllables = ["ta", "ri", "mo", "len", "sku", "dor"]
    def sentence(n):
        return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n)).capitalize() + "."

    rows = [(100 + i, "\n".join(sentence(12) for _ in range(rng.randrange(4, 9))), rng.choice(["en", "fr"])) for i in range(400)]
    rows += [(900, " ".join(rng.choices("QXZ#*$%&|<>", k=1)[0] * 3 for _ in range(200)), "en"), (901, sentence(30) + "\nsame line\n\n same line\nsame line\n\n", None)]
    rows += odd_texts
    frame = documents(rows)
    judged = judge(frame)
    assert judged.columns == [*frame.columns, "quality"]
    found = {r.doc_id: r.quality for r in judged.collect()}
    assert all(found[100 + i].kept for i in range(400))
    assert not found[900].kept and not found[900].base_failed and found[900].n_symbols > 200
    assert found[901].n_dup_lines == 1 and found[901].kept
    assert found[1] == found[2] and found[1].n_words == 0 and found[1].base_failed and not found[1].kept
    assert found[8].word_chars == 12 and found[8].n_words == 4
    assert found[10].n_repeat_words == 30000
    assert judge(documents([])).count() == 0


def test_band_is_narrow_for_long_texts_and_wide_for_short_ones(documents):
    """All texts are made up: words of random syllables, and the same with symbols after each word."""
    rng = random.Random(5)

    def words(n, syllables=("ta", "ri", "mo", "len", "sku", "dor", "pia", "nus")):
        return ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n)]

    rows = [(i, " ".join(words(rng.choice([25, 100, 400, 1600])))) for i in range(600)]
    junk = [(1000 + i, " ".join(w + rng.choice(["***", "$$$", "&&&"]) for w in words(400))) for i in range(30)]
    kept = {r.doc_id for r in judge(documents(rows + junk)).filter("quality.kept").collect()}
    assert len(kept & {i for i, _ in rows}) >= 597
    assert not kept & {i for i, _ in junk}


def test_rare_language_keeps_its_own_band(documents):
    """All texts are made up.  The rare language has one text in 12,000, and shares no letter with the common one."""
    rng = random.Random(6)
    common = [" ".join(rng.choices(["tari", "molen", "sku", "dor"], k=20)) for _ in range(50)]
    rows = [(i, common[i % 50], "en") for i in range(12000)]
    rare = " ".join("".join(rng.choices("BCFGHJVWXZ", k=5)) for _ in range(60))
    kept = {r.doc_id for r in judge(documents([*rows, (20000, rare, "xx"), (20001, rare, None)])).filter("quality.kept").collect()}
    assert 20000 in kept and 20001 not in kept


def test_repeated_words_equal_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        words = [b"ab"[i : i + 1] for i in rng.choices([0, 1], k=rng.randrange(40))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert repeated_words(words) == len(covered)


@pytest.mark.parametrize("texts", [["the cat sat on the mat", "the dog sat on the log", "Ça va"], [""]])
def test_probabilities_sum_to_one(documents, texts):
    model = train(documents(list(enumerate(texts))))
    counts = Counter(c for t in texts for c in codes(t.encode()).tolist())
    assert sorted(counts) == model.levels[-1].codes.tolist()
    contexts = np.array([0, 0xFFFFFF, 0x0A0A0A, *(c >> 8 for c in counts), *(c & 0xFFFFFF for c in counts)], np.uint32)
    following = (contexts[:, None] << 8 | np.arange(256, dtype=np.uint32)).reshape(-1)
    assert np.allclose(model.probability(following).astype(float).reshape(-1, 256).sum(axis=1), 1, atol=1e-3)


def test_perplexity_is_the_mean_over_bytes():
    grams = np.array(sorted(set(codes(b"abc abd").tolist())))
    model = kneser_ney(grams, np.ones(len(grams), np.int64))
    c = [*b"\n\n\nabd"]
    by_hand = model.probability(np.array([(c[i] << 24) + (c[i + 1] << 16) + (c[i + 2] << 8) + c[i + 3] for i in range(3)], np.uint32))
    assert math.isclose(log_perplexity(model, b"abd"), -sum(math.log(p) for p in by_hand) / 3, rel_tol=1e-6)


def test_every_byte_is_its_own_symbol(documents):
    """Texts that differ in one digit, punctuation mark or non-ASCII letter only; the model has seen the first of each pair."""
    model = train(documents([(i, "it cost 11 euros, not more. é", "en") for i in range(20)]))
    seen = log_perplexity(model, "it cost 11 euros, not more. é".encode())
    for other in ("it cost 17 euros, not more. é", "it cost 11 euros; not more. é", "it cost 11 euros, not more. è"):
        assert log_perplexity(model, other.encode()) > seen + 0.05


def test_junk_with_many_symbols_stays_out_of_the_model(documents):
    """All texts are made up.  Some are junk of ordinary words and changing symbols."""
    rng = random.Random(7)

    def words(n):
        return ["".join(rng.choices(("ta", "ri", "mo", "len", "sku", "dor", "pia"), k=rng.randrange(1, 4))) for _ in range(n)]

    rows = [(i, " ".join(words(200)), "en") for i in range(200)]
    junk = [(1000 + i, " ".join(w + 3 * rng.choice("#*$%&") for w in words(200)), "fr" if i % 2 else "en") for i in range(40)]
    kept = {r.doc_id for r in judge(documents([*rows, *junk, *((5000 + i, t, "fr") for i, t, _ in rows)])).filter("quality.kept").collect()}
    assert kept == {i for i, *_ in rows} | {5000 + i for i, *_ in rows}

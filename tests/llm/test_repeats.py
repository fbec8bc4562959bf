import random
from collections import Counter

import pytest

from panelkit.llm import repeats
from panelkit.llm.repeats import WINDOW, remove_repeats, repeated_windows, transform


def brute(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + WINDOW] for d in data for i in range(len(d) - WINDOW + 1))
    for d in data:
        gone = {k for i in range(len(d) - WINDOW + 1) if seen[d[i : i + WINDOW]] > 1 for k in range(i, i + WINDOW)}
        yield bytes(b for k, b in enumerate(d) if k not in gone), sum(k - 1 not in gone for k in gone)


def test_transform_is_that_of_sorted_suffixes():
    rng = random.Random(10)
    for _ in range(30):
        texts = [bytes(rng.choices(b"\0ab\xff", k=rng.randrange(1, 12))) for _ in range(rng.randrange(1, 5))]
        suffixes = [([b + len(texts) for b in t[i:]] + [k], t[i - 1] + 1 if i else 0) for k, t in enumerate(texts) for i in range(len(t) + 1)]
        assert transform(texts).tolist() == [before for _, before in sorted(suffixes)]


def test_merged_transforms_show_repeated_windows():
    rng = random.Random(11)
    base = bytes(rng.choices(b"abc", k=500))
    shards = [[base[k : k + 260] for k in rng.sample(range(200), 3)] + [bytes(rng.choices(b"abc", k=300))] for _ in range(4)]
    seen = Counter(t[i : i + WINDOW] for s in shards for t in s for i in range(len(t) - WINDOW + 1))
    expected = [[seen[t[i : i + WINDOW]] > 1 for t in s for i in range(len(t) - WINDOW + 1)] for s in shards]
    assert [f.tolist() for f in repeated_windows([transform(s) for s in shards])] == expected


@pytest.mark.parametrize("room", [4 << 20, 900])
def test_equals_counting_every_window(spark, documents, odd_texts, scratch, monkeypatch, room):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", room)
    rng = random.Random(12)
    passages = ["".join(rng.choices("abcdé ñ\n", k=rng.choice([150, 190, 199, 200, 201, 350, 900]))) for _ in range(12)]
    texts = [t[:9000] if t else t for _, t in odd_texts]
    for _ in range(60):
        texts.append("".join(rng.choice(passages)[rng.randrange(3) :] + "".join(rng.choices("xyz", k=rng.randrange(40))) for _ in range(rng.randrange(4))))
    texts += [texts[20]] * 3 + ["a" * 199, "b" * 200, "c" * 201, "ab" * 150]
    documents(list(enumerate(texts))).write.parquet(f"{scratch}/docs")
    found = {r.doc_id: r for r in remove_repeats(spark.read.parquet(f"{scratch}/docs")).collect()}
    assert len(found) == len(texts)
    for i, (kept, spans) in enumerate(brute(texts)):
        assert (bytes(found[i].kept), len(found[i].removed), found[i].n_bytes) == (kept, spans, len((texts[i] or "").encode())), i
    documents([]).write.parquet(f"{scratch}/none")
    assert remove_repeats(spark.read.parquet(f"{scratch}/none")).count() == 0

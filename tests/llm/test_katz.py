import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import chunks
from panelkit.llm.katz import DISCOUNTED, discounts, score_documents


def words(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").encode().split() + [b"\n"]


class Brute:
    """The same model from whole dictionaries."""

    def __init__(self, texts):
        runs = [words(t) for t in texts]
        self.one = Counter(w for r in runs for w in r)
        self.two = Counter(p for r in runs for p in zip([b"\n", *r], r))
        self.total, self.after = sum(self.one.values()), Counter()
        for (v, _), n in self.two.items():
            self.after[v] += n
        self.d1, self.d2 = (discounts(np.array([sum(n == r for n in c.values()) for r in range(DISCOUNTED + 2)])) for c in (self.one, self.two))

    def unigram(self, w):
        def p(n):
            return n * self.d1[min(n, DISCOUNTED + 1)] / (self.total + 0.5)

        return p(self.one[w]) if self.one[w] else 1 - sum(p(n) for n in self.one.values())

    def bigram(self, v, w):
        def p(n):
            return n * self.d2[min(n, DISCOUNTED + 1)] / (self.after[v] + 0.5)

        if n := self.two[v, w]:
            return p(n)
        if not self.after[v]:
            return self.unigram(w)
        seen = [(x, n) for (u, x), n in self.two.items() if u == v]
        return (1 - sum(p(n) for _, n in seen)) / (1 - sum(self.unigram(x) for x, _ in seen)) * self.unigram(w)


@pytest.mark.parametrize("room", [8 << 20, 300])
def test_equals_whole_dictionaries_and_sums_to_one(spark, documents, odd_texts, scratch, monkeypatch, room):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", room)
    rng = random.Random(9)
    vocabulary = [f"W{i}" for i in range(40)]
    rows = [(i, t) for i, t in odd_texts if i != 10]
    rows += [(100 + i, " ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(40)], k=rng.randrange(30)))) for i in range(120)]
    documents(rows).write.parquet(f"{scratch}/docs")
    found = score_documents(spark.read.parquet(f"{scratch}/docs"), F.col("doc_id") % 3 != 0).collect()
    model = Brute([t for i, t in rows if i is not None and i % 3])
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        own = words(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(model.one[w] > 0 for w in own), model.total)
        assert r.trained_on == (r.doc_id is not None and r.doc_id % 3 != 0)
        plain = sum(math.log10((model.one[w] + 0.5) / (model.total + 0.5 * (len(model.one) + 1))) for w in own)
        assert math.isclose(r.base_score, plain, rel_tol=1e-9)
        score = sum(math.log10(model.bigram(v, w)) for v, w in zip([b"\n", *own], own))
        assert math.isclose(r.score, score, rel_tol=1e-5, abs_tol=1e-5)
    for history in (b"\n", b"w0", b"w39", b"never"):
        assert math.isclose(sum(model.bigram(history, w) for w in [*model.one, b"unknown"]), 1, rel_tol=1e-9)


def test_scores_when_files_are_split_otherwise_later(spark, documents, scratch):
    documents([(i, f"a b c{i}") for i in range(60)]).repartition(6).write.parquet(f"{scratch}/docs")
    scored = score_documents(spark.read.parquet(f"{scratch}/docs"), F.lit(True))
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        assert scored.count() == 60
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.set("spark.sql.files.openCostInBytes", before)


def test_no_rows_and_no_training_rows(spark, documents, scratch):
    for name, rows in (("none", []), ("one", [(1, "a b")])):
        documents(rows).write.parquet(f"{scratch}/{name}")
        found = score_documents(spark.read.parquet(f"{scratch}/{name}"), F.lit(False)).collect()
        assert [(r.n_tokens, r.n_known, r.score) for r in found] == [(3, 0, 0.0)] * len(rows)

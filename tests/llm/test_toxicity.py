"""The toxic words here are invented syllables."""

import random
from itertools import product

import numpy as np

from panelkit.llm.toxicity import marginals, score_toxicity, train_on


def test_marginals_equal_summing_over_all_labellings():
    rng = np.random.default_rng(7)
    lengths, move = np.array([3, 0, 5, 1]), np.array([[2.0, 0.3], [0.7, 1.4]])
    score = rng.normal(size=lengths.sum())
    found, at = marginals(score, lengths, move), 0
    for n in lengths:
        own, total, toxic = score[at : at + n], 0.0, np.zeros(n)
        for tags in product((0, 1), repeat=int(n)):
            weight = np.exp((own * tags).sum()) * np.prod([move[a, b] for a, b in zip(tags, tags[1:])])
            total += weight
            toxic += weight * np.array(tags)
        assert np.allclose(found[at : at + n], toxic / total)
        at += n


def test_learns_toxic_words_from_document_labels(spark, documents, odd_texts):
    rng = random.Random(8)
    words = ["".join(rng.choices(["ta", "ri", "mo", "len", "sku", "dor"], k=rng.randrange(1, 4))) for _ in range(500)]
    rows, labels = [], []
    for i in range(100, 900):
        text, toxic = rng.choices(words, k=rng.randrange(5, 80)), i % 4 == 0
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["Grublex", "Vonkzar" + rng.choice(words)])
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = documents(rows + odd_texts)
    train = spark.createDataFrame([x for x in labels if x[0] % 5] + [(None, 1), (101, None)], "doc_id long, toxic int")
    scored = score_toxicity(docs, train_on(docs, train))
    assert scored.columns == [*docs.columns, "toxicity"]
    found = {r.doc_id: r for r in scored.collect()}
    held_out = [(found[i].toxicity.score >= 0.3) == bool(t) for i, t in labels if i % 5 == 0]
    assert sum(held_out) >= 0.97 * len(held_out)
    spans = [found[i].text[s.start : s.end] for i, t in labels if t for s in found[i].toxicity.spans]
    assert len(spans) > 150 and sum(s.startswith(("Grublex", "Vonkzar")) for s in spans) >= 0.97 * len(spans)
    assert found[1].toxicity.score == found[2].toxicity.score == 0.0
    nothing = train_on(documents([]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(documents([(1, "a b")]), nothing).first().toxicity.score < 0.3

"""Source divergences against a plain recomputation in whole numbers."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelkit.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, top):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        words = Counter(TERM.findall(text.translate(LOWER)))
        held[lang].update(set(words))
        counts[lang, source].update(words)
    result = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in held[lang].items() if n >= least]
        sources = sorted(s for own, s in counts if own == lang)

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        overall = shares(sum((counts[lang, s] for s in sources), Counter()))

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources:
            pairs = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-apart(own[s][t], overall[t]), t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > overall[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(found, 1)]
    return sorted(result)


def rows():
    texts = ["Ash oak ash", "oak élan ÉLAN elm", "elm", "", None, "12 34 -", "oak\x00elm_ash fir", "fir " * 50, "yew yew", "日本 oak"]
    made = [("en", f"s{i % 3}", t) for i, t in enumerate(texts * 3)] + [(None, None, t) for t in texts] + [("", "s1", "oak elm"), ("de", "s0", "Wort"), ("fr", None, None)]
    return made + [("en", "only blanks", " 1 ")]


@pytest.mark.parametrize(("least", "top"), [(1, 10), (3, 2), (10, 10)])
def test_matches_a_plain_recomputation(spark, least, top, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS", 7)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows()], "lang string, source string, text string, term string, value int").repartition(5)
    assert sorted(map(tuple, divergence.source_divergences(docs, least, top).collect())) == expected(rows(), least, top)


def test_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergences(docs).collect() == []


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = ("Oak elm" + " 9" * 5 + "élm ") * 40
    whole = divergence.count_terms(text.encode())
    monkeypatch.setattr(divergence, "PIECE_BYTES", 5)
    assert divergence.count_terms(text.encode()) == whole == Counter({b"oak": 40, b"elm": 40, "élm".encode(): 40})


def test_full_stripes_are_handed_over_and_merged(spark, monkeypatch):
    docs = spark.createDataFrame(rows(), "lang string, source string, text string").coalesce(1)
    batches = docs.selectExpr("coalesce(lang, '') lang", "coalesce(source, '') source", "cast(coalesce(text, '') as binary) text").toArrow().to_batches()

    def merged():
        found = Counter()
        for batch in divergence._fold(iter(batches)):
            for r in batch.to_pylist():
                for s, d, n in zip(r["source"], r["documents"], r["occurrences"], strict=True):
                    found[r["lang"], r["term"], s, "documents"] += d
                    found[r["lang"], r["term"], s, "occurrences"] += n
        return found

    whole = merged()
    monkeypatch.setattr(divergence, "STRIPES_IN_MEMORY", 2)
    assert merged() == whole


def test_shares_stay_exact_for_large_counts():
    counts, terms = [0, 1, 7_654_321_987_654], 123_456
    total = sum(counts)
    assert divergence.share(np.array(counts), total, terms).tolist() == [1 + 10**9 * (c + 2) // (total + 2 * terms) for c in counts]

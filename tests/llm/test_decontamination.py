import random
import re

import pytest

from panelkit.llm import decontamination
from panelkit.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return WORD.findall(lower)


def brute(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(13, len(w))
        for window in {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else ():
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) == window:
                    hit.update(range(at, at + size))
                    found.add(item_id)
    return len(own), len(hit), sorted(str(i) for i in found - {None})


@pytest.mark.parametrize("room", [8 << 20, 400])
def test_equals_comparing_every_window(spark, documents, odd_texts, monkeypatch, room):
    monkeypatch.setattr(decontamination, "MAX_AUTOMATON_BYTES", room)
    rng = random.Random(5)
    vocabulary = ["a", "b", "Ça", "d9"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 6, 12, 13, 14, 20, 40])))) for i in range(30)]
    items = [i for i in items if len(i[1].split()) > 5] + [(90, None), (91, "..."), (92, "one, TWO"), (None, "no id here"), (93, "one two"), (7, items[7][1])]
    docs = list(odd_texts)
    for i in range(60):
        parts = []
        for _ in range(4):
            item = rng.choice(items)[1] or ""
            cut = item.split()[rng.randrange(4) : rng.randrange(10, 45)]
            parts += [*cut, *rng.choices(vocabulary, k=rng.randrange(6))]
        docs.append((100 + i, rng.choice(["-", " ", "\n"]).join(parts)))
    frame = documents(docs)
    found = find_contamination(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == [*frame.columns, "contamination"]
    rows = found.collect()
    assert len(rows) == len(docs)
    for r in rows:
        c = r.contamination
        assert (c.n_words, c.n_hit, c["items"]) == brute(r.text, items), r.doc_id
        assert sum(len(words(r.text[s.start : s.end])) for s in c.spans) == c.n_hit


def test_no_items_and_no_documents(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(documents([(1, "a b")]), none).first().contamination.n_hit == 0
    assert find_contamination(documents([]), none).count() == 0

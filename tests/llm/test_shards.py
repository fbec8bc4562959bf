import zlib
from collections import defaultdict

from panelkit.llm.shards import shard_documents


def test_shards_are_gapless_stable_and_grow_only_into_the_new_one(documents, odd_texts):
    rows = odd_texts + [(i, f"text {i % 7}") for i in range(100, 3100)] + [(55, "hot key")] * 1500
    found = shard_documents(documents(rows), 7).collect()
    assert len(found) == len(rows)
    slots, shard_of = defaultdict(list), {}
    for r in found:
        slots[r.shard].append(r.slot)
        assert shard_of.setdefault(r.doc_id, (r.shard, r.grown_shard)) == (r.shard, r.grown_shard)
        assert r.grown_shard in (r.shard, 7) and r.law == "key"
    assert set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    moved = sum(s != g for s, g in shard_of.values()) / len(shard_of)
    assert 0.09 < moved < 0.16
    spread = [sum(s == k for s, _ in shard_of.values()) for k in range(7)]
    assert max(spread) < 1.2 * len(shard_of) / 7
    texts = defaultdict(set)
    for i, text in rows:
        texts[i].add((len((text or "").encode()) + 16, zlib.crc32((text or "").encode())))
    assert all((r.size, r.text_crc32) in texts[r.doc_id] for r in found)


def test_no_rows(documents):
    assert shard_documents(documents([]), 3).count() == 0


def test_shards_stay_when_more_are_added(documents):
    docs = documents([(i, "t") for i in range(500)])
    five = {r.doc_id: r for r in shard_documents(docs, 5).collect()}
    six = {r.doc_id: r.shard for r in shard_documents(docs, 6).collect()}
    assert all(six[i] == r.grown_shard for i, r in five.items())

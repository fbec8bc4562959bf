import random

import numpy as np
import xxhash

from panelkit.llm.simhash import keep_one_of_each_group, near_duplicates, trie_links


def brute_print(text, k=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, distance):
    group = list(range(len(prints)))
    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance:
                x, y = find(i), find(j)
                group[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(prints))]


def test_trie_join_finds_the_same_groups_as_comparing_all():
    rng = random.Random(3)
    for distance, top in ((0, 0), (1, 0), (2, 0), (3, 0), (2, 21)):
        prints = {rng.getrandbits(64) for _ in range(60)}
        for p in list(prints):
            for _ in range(rng.randrange(6)):
                p ^= sum(1 << rng.randrange(64 - top) for _ in range(rng.randrange(1, 4)))
                prints.add(p % (1 << 64))
        prints = sorted(prints)
        root = trie_links(np.array(prints, np.uint64), top, distance)
        if top == 0:
            assert root.tolist() == brute_groups(prints, distance)
        else:
            assert all((prints[i] >> 43) == (prints[r] >> 43) for i, r in enumerate(root))


def test_groups_of_documents(documents, odd_texts):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(200)]
    rows = list(odd_texts)
    for i in range(40):
        words = rng.choices(vocabulary, k=120)
        for j in range(rng.choice([1, 1, 3, 12])):
            rows.append((1000 + 20 * i + j, " ".join(words)))
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    frame = documents(rows)
    found = near_duplicates(frame).collect()
    assert len(found) == len(rows)
    texts = {}
    for i, text in rows:
        texts[i] = brute_print(text)
    ids = sorted((i for i in texts if i is not None))
    roots = brute_groups([texts[i] for i in ids], 2)
    expected = {i: ids[r] for i, r in zip(ids, roots)}
    assert len(set(expected.values())) < len(ids)
    for r in found:
        assert r.fingerprint % (1 << 64) == texts[r.doc_id]
        assert r.component_id == expected.get(r.doc_id)
    assert near_duplicates(documents([])).count() == 0


def test_kept_rows_stay_the_same_when_files_are_split_otherwise(spark, documents, scratch):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(60)]
    documents([(i, texts[i % 60]) for i in range(90)]).repartition(6).write.parquet(f"{scratch}/docs")
    kept = keep_one_of_each_group(spark.read.parquet(f"{scratch}/docs"))
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        assert sorted(r.doc_id for r in kept.collect()) == list(range(60))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.set("spark.sql.files.openCostInBytes", before)

"""The Merkle manifest against trees built in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelkit.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def sealed(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """The root and each node's proof."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run = at // 8 * 8
            proofs[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 8])))
            place[i] = at // 8
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, lang in rows:
        groups[lang].append((doc_id is not None, doc_id, digest(sealed(doc_id), sealed(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, above = tree([subroot for subroot, _ in trees])
    return sorted(
        (leaf, subroot, root, own + upper)
        for g, (subroot, proofs), upper in zip(order, trees, above, strict=True)
        for (*_, leaf), own in zip(sorted(groups[g]), proofs, strict=True)
    )


def sizes():
    langs = {"one": 1, "eight": 8, "nine": 9, "block": 512, "more": 513, "é": 70, "": 3, None: 2}
    return [(i, f"text {i}", lang) for lang, n in langs.items() for i in range(n)]


@pytest.mark.parametrize("rows", [
    sizes(), [(1, "alone", "en")], [(None, None, None), (None, "no id", None), (3, "", "en"), (3, "", "en"), (3, "other", "en")],
    [(i, "x", f"lang {i:02}") for i in range(10)],
], ids=["sizes", "single leaf", "repeated and missing ids", "many trees"])
def test_proofs_match_plain_trees(documents, rows):
    proofs = manifest.inclusion_proofs(documents(rows), manifest.row_digest(F.col("doc_id"), F.col("text")), keep=["doc_id", "text"])
    found = proofs.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found) == expected(rows)
    assert all(r.folded == r.root and r.leaf == digest(sealed(r.doc_id), sealed(r.text)) for r in found)


def test_a_changed_row_does_not_lead_to_the_root(documents):
    rows = [(i, f"Text {i}", "en") for i in range(20)]
    proofs = manifest.inclusion_proofs(documents(rows), manifest.row_digest(F.col("text")))
    changed = manifest.row_digest(F.concat(F.lit("text "), F.col("doc_id").cast("string")))
    assert proofs.filter(manifest.fold(changed, F.col("proof")) == F.col("root")).count() == 0


def test_empty_table_has_no_proofs(documents):
    assert manifest.inclusion_proofs(documents([(1, "a")]).limit(0), manifest.row_digest(F.col("text"))).collect() == []


def test_only_lower_casing_that_changes_a_text_is_found_out(spark, documents, scratch):
    documents([(i, t, "en") for i, t in enumerate(["All Caps", "none", None, "ÉÀ"] * 10)]).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in manifest.document_proofs(spark, scratch).collect()}
    assert len(found) == 40 and {r.root for r in found.values()} == {found[0].root}
    failed = {i for i, r in found.items() if not r.verified}
    assert failed and all(i % 4 == 0 for i in failed)

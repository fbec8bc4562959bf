from panelkit.llm.licence_scan import NOTICES, PHRASES, document_frequencies, find_licences


def test_phrases_and_notices(documents, odd_texts):
    assert all(f" {key} " in f" {text} " for _, key, text in NOTICES)
    rows = odd_texts + [(100 + i, f"Some words first. {text.capitalize()}, and more") for i, (_, _, text) in enumerate(NOTICES)]
    rows += [
        (200, "Under the MIT-License. cc BY-NC; under the mit license"), (201, "under the mit licenses"), (202, "software conditions hereby granted"),
        (203, "This work is licensed under the GNU General Public License, version 3."), (204, "apache license, version 2.0"),
    ]
    docs = documents(rows)
    frequencies = document_frequencies(docs)
    assert frequencies[b"under"] == sum("under" in (t or "").lower().replace("-", " ").split() for _, t in rows)
    found = {r.doc_id: r.licences for r in find_licences(docs, frequencies, len(rows)).collect()}
    for i, (label, _, _) in enumerate(NOTICES):
        assert max(found[100 + i].notices, key=lambda n: n.score).score == 1.0
        assert label in {n.label for n in found[100 + i].notices if n.score == 1.0}
    assert [(p.start, p.label) for p in found[200].places] == [(0, "mit"), (4, "cc-by-nc"), (7, "mit")] and found[200].n_words == 11
    assert [p.label for p in found[204].places] == ["apache-2"]
    assert not found[201].places and not found[202].places and not found[202].notices
    assert [n.label for n in found[203].notices] == ["gpl-3"]
    assert not any(found[i].places or found[i].notices for i, _ in odd_texts)
    assert set(PHRASES.values()) <= {label for label, _, _ in NOTICES}

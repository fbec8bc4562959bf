"""All credentials here are made up for the tests."""

import hashlib

from panelkit.llm.secret_scan import find_secrets, labelled_strings, mask_secrets, train_ratio

PROSE = "the reader opens another letter and writes about garden paths under morning clouds while seven people listen "


def found(docs, ratio):
    return {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.secrets.spans] for r in find_secrets(docs, ratio).collect()}


def test_known_and_random_secrets(documents, odd_texts):
    train = documents([(i, PROSE * 3) for i in range(20)])
    ratio = train_ratio(labelled_strings(train))
    token = "Zk3uQ9xT7bWv2LmP0sRj5YdH8c"  # made up
    digest = hashlib.sha1(b"x").hexdigest()
    docs = documents(
        [
            (100, f'é Password = "{digest}" and token: short'), (101, "AKIAABCDEFGHIJKLMN AKIASHORT"), (102, f"see {token} here"),
            (103, "letter_writes_about_garden_paths under/morning/clouds/reader"), (104, "secret=secret=abcdefghijk"),
            (105, "0123456789abcdef0123 0123456789abcde"),
        ]
        + odd_texts
    )
    spans = found(docs, ratio)
    assert spans[100] == [("assign", f'Password = "{digest}'), ("hex", digest)]
    assert spans[101] == [("access", "AKIAABCDEFGHIJKLMN")]
    assert spans[102] == [("random", token)]
    assert spans[103] == []
    assert spans[104] == [("assign", "secret=secret=abcdefghijk")]
    assert spans[105] == [("hex", "0123456789abcdef0123")]
    assert not any(spans[i] for i, _ in odd_texts)
    masked = {r.doc_id: r.text for r in mask_secrets(docs, ratio).collect()}
    assert masked[100] == 'é [secret]" and token: short' and masked[1] is None and masked[2] == ""


def test_models_tell_held_out_strings_apart(documents):
    ratio = train_ratio(labelled_strings(documents([(i, PROSE * 3) for i in range(20)])))
    fresh = [hashlib.sha256(bytes([i])).hexdigest()[:30].translate(str.maketrans("0123", "GhJk")) for i in range(50)]
    plain = [f"{a}_{b}_{c}" for a, b, c in zip(PROSE.split(), PROSE.split()[3:], PROSE.split()[5:]) if len(a + b + c) > 18]
    docs = documents(list(enumerate(fresh + plain)))
    spans = found(docs, ratio)
    assert sum(bool(spans[i]) for i in range(50)) >= 49
    assert not any(spans[50 + i] for i in range(len(plain)))


def test_random_part_beside_a_known_span(documents):
    ratio = train_ratio(labelled_strings(documents([(i, PROSE * 3) for i in range(20)])))
    number, rest = "1234567890123456789", "-Zk3uQ9xT7bWv2LmP0sRj5YdH8cNf4GqA6eXo1KiB"  # made up
    docs = documents([(1, f"see {number}{rest} here"), (2, f"see garden_paths_under_{number}_morning_clouds here"), (3, f"{rest[1:]}_{number}{rest}")])
    spans = found(docs, ratio)
    assert spans[1] == [("hex", number), ("random", rest)]
    assert spans[2] == [("hex", number)]
    assert spans[3] == [("random", f"{rest[1:]}_"), ("hex", number), ("random", rest)]
    assert {r.doc_id: r.text for r in mask_secrets(docs, ratio).collect()}[1] == "see [secret][secret] here"


def test_no_samples(documents):
    ratio = train_ratio(labelled_strings(documents([])))
    assert not ratio.any() and find_secrets(documents([]), ratio).count() == 0

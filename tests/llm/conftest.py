import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the library too, wherever the tests are started from.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, value string, _0 int, spans string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes documents from (id, text) or (id, text, lang); they carry extra columns with names that operators use."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", None, None if r[1] is None else len(r[1]), "x", 1, "s") for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """NULL, empty, blank, repeated and very long texts, with non-ASCII letters and every kind of white space."""
    return [
        (1, None), (2, ""), (3, " \n\t\x0b\x0c\r "), (4, "One"), (5, "Éa ñé ÉA"), (6, "one two"), (7, "a b c d e f g h\n" * 3),
        (8, "x\u00a0y \u2003z 日本語 テキスト"), (9, "one two"), (9, "one two"), (None, "no id here at all"), (10, "word " * 30000),
    ]

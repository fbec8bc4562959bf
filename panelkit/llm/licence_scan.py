"""Find licence notices by a positional index of their rarest words.

Each notice is indexed by those of its words that are rarest in the corpus, with their positions.  A
document looks up the index words that it holds; words of one notice that keep their distances agree
on where it would start.  The notice counts if its key phrase stands there too.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.texts import alnum_words, per_text, read_table

# Short phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices of common licences: label, key phrase, text.  Words as the scanner sees them.
NOTICES = [
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl-2", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    ("gpl", "under the terms of the gnu general public license", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "gnu affero general public license", "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("mpl-2", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by-nc", "creative commons attribution noncommercial", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by", "creative commons attribution 4", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "creative commons attribution sharealike", "licensed under a creative commons attribution sharealike 4 0 international license"),
]
INDEX_WORDS = 5  # rarest words of each notice in the index
AGREEING = 2  # index words that must agree on a start


def _vocabulary() -> list[bytes]:
    return sorted({w for _, _, text in NOTICES for w in text.encode().split()})


def document_frequencies(docs: DataFrame) -> dict[bytes, int]:
    """In how many documents each word of the notices stands, over all documents."""

    def make():
        vocabulary = frozenset(_vocabulary())
        return lambda text: ([w.decode() for w in vocabulary.intersection(alnum_words(text))],)

    words = docs.select(F.explode(per_text(make, "words array<string>")("text")["words"]).alias("word"))
    return {row["word"].encode(): row["count"] for row in words.groupBy("word").count().collect()}


class NoticeIndex:
    def __init__(self, frequencies: dict[bytes, int], documents: int):
        self.notices = [(label, phrase.encode().split(), text.encode().split()) for label, phrase, text in NOTICES]
        self.idf = {w: math.log((documents + 1) / (frequencies.get(w, 0) + 1)) for w in _vocabulary()}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, _, words) in enumerate(self.notices):
            for word in sorted(set(words), key=lambda w: (-self.idf[w], w))[:INDEX_WORDS]:
                self.postings[word] += [(i, at) for at, w in enumerate(words) if w == word]
        self.phrases = [(tuple(p.encode().split()), label) for p, label in PHRASES.items()]
        self.rare = frozenset(self.postings) | {words[-1] for words, _ in self.phrases}

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], dict[str, float]]:
        """(start, label) of each naming phrase; best share of its weight in place per notice label."""
        present = self.rare.intersection(words)
        if not present:
            return [], {}
        places = defaultdict(list)
        for at, word in enumerate(words):
            if word in present:
                places[word].append(at)
        named = [
            (at - len(phrase) + 1, label)
            for phrase, label in self.phrases
            for at in places.get(phrase[-1], ())
            if at >= len(phrase) - 1 and tuple(words[at - len(phrase) + 1 : at + 1]) == phrase
        ]
        votes: dict[tuple[int, int], int] = defaultdict(int)
        for word in present:
            for notice, offset in self.postings.get(word, ()):
                for at in places[word]:
                    votes[notice, at - offset] += 1
        scores: dict[str, float] = {}
        for (notice, start), agreeing in votes.items():
            label, key, text = self.notices[notice]
            if agreeing < AGREEING:
                continue
            at = start + next(i for i in range(len(text)) if text[i : i + len(key)] == key)
            if at < 0 or words[at : at + len(key)] != key:
                continue
            total = sum(self.idf[w] for w in text)
            held = sum(self.idf[w] for i, w in enumerate(text) if 0 <= start + i < len(words) and words[start + i] == w)
            scores[label] = max(scores.get(label, 0.0), held / total if total else 1.0)
        return named, scores


RESULT = "n_words long, places array<struct<start:int,label:string>>, notices array<struct<label:string,score:double>>"


def find_licences(docs: DataFrame, frequencies: dict[bytes, int], documents: int, result: str = "licences") -> DataFrame:
    """``docs`` with a struct column ``result``: words, naming phrases with their places, and notices with scores.

    A NULL or empty text has no words and no licence.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequencies, documents))

    def make():
        index = NoticeIndex(*shared.value)

        def one(text: bytes) -> tuple:
            words = alnum_words(text)
            named, scores = index.scan(words)
            return (
                len(words), [{"start": at, "label": label} for at, label in sorted(named)],
                [{"label": label, "score": score} for label, score in sorted(scores.items())],
            )

        return one

    return docs.withColumn(result, per_text(make, RESULT)("text"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes; a naming phrase scores 1, a notice its share in place."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_licences(docs, document_frequencies(docs), docs.count()).select("doc_id", "licences.*")
    base, starts = F.transform("places", lambda p: p["label"]), F.transform("places", lambda p: p["start"].cast("long"))
    labels = F.concat(base, F.transform("notices", lambda n: n["label"]))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0))).alias("score"),
    )

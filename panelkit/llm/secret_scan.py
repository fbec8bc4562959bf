"""Find credentials: known formats, plus strings that look random to character Markov models.

Two first-order models, one of random strings and one of ordinary identifiers, are trained on
labelled samples.  What no known format covers of a long token is a secret when its log-likelihood ratio,
random against ordinary, is high enough in total and per character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.texts import per_text, read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_VALUE = 12
KINDS = ("assign", "access", "hex", "random")

TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
MIN_RATIO_PER_CHAR = 0.5  # natural logarithms
MIN_RATIO = 12.0
SAMPLE_DOCUMENTS = 2000  # bound of the labelled sample that trains the models


def labelled_strings(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``value``, ``is_random``: ordinary identifiers and random strings made from some documents.

    Ordinary ones are the documents' plain words, alone and joined in the usual ways (``snake_case``,
    ``kebab-case``, ``camelCase``, paths).  Random ones are digests of the texts in hexadecimal and base 64.
    About ``documents`` documents are taken, by a hash of id and text, so a rerun takes the same ones.
    """
    text, share = F.coalesce(F.col("text"), F.lit("")), documents / max(docs.count(), 1)
    sample = docs.select(text.alias("text"), F.xxhash64("doc_id", text).alias("_order"))
    sample = sample.filter(F.pmod("_order", F.lit(1 << 30)) < share * (1 << 30))
    words = F.filter(F.split("text", r"[\s.,;:!?]+"), lambda w: w.rlike("^[A-Za-z][a-z]{1,29}$"))
    groups = F.transform(F.sequence(F.lit(1), F.greatest(F.size("w") - 3, F.lit(1)), F.lit(4)), lambda i: F.slice("w", i, 4))
    groups = sample.select(words.alias("w")).select(F.explode(groups).alias("g"))
    ordinary = groups.select(
        F.explode(
            F.array(
                *[F.array_join("g", joiner) for joiner in ("_", "-", "/", "")],
                F.array_join(F.transform("g", F.initcap), ""), F.upper(F.array_join("g", "_")),
            )
        ).alias("value"),
        F.lit(False).alias("is_random"),
    )
    digest = F.sha2(F.concat_ws(":", "_order", "text").cast("binary"), 512)
    random = sample.select(
        F.explode(F.array(digest, F.base64(F.unhex(digest)), F.base64(F.unhex(F.sha2(digest.cast("binary"), 512))))).alias("value"),
        F.lit(True).alias("is_random"),
    )
    return ordinary.union(random)


def train_ratio(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character pair, from samples (``value``, ``is_random``).

    Spark counts the pairs; at most one row per label and pair of the alphabet reaches the Spark driver.
    Counts are smoothed by one, so an empty sample gives ratio 0 for every pair.
    """
    value = F.regexp_replace("value", f"[^{re.escape(ALPHABET)}]", "")
    pairs = samples.select("is_random", value.alias("v")).filter(F.length("v") > 1).select(
        "is_random", "v", F.explode(F.sequence(F.lit(1), F.length("v") - 1)).alias("i")
    )
    counts = np.ones((2, len(ALPHABET), len(ALPHABET)))
    for row in pairs.groupBy("is_random", F.substring("v", F.col("i"), F.lit(2)).alias("pair")).count().collect():
        counts[int(row["is_random"]), ALPHABET.index(row["pair"][0]), ALPHABET.index(row["pair"][1])] += row["count"]
    logs = np.log(counts / counts.sum(axis=2, keepdims=True))
    return logs[1] - logs[0]


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known formats, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def uncovered(start: int, end: int, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a range outside the known spans."""
    for a, _, b in known:
        if a >= end:
            break
        if a > start:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def random_spans(text: str, ratio: np.ndarray, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Tokens, or their parts outside the known spans, that look random."""
    found = []
    for m in TOKEN.finditer(text):
        for start, end in uncovered(m.start(), m.end(), known):
            code = [ALPHABET.index(c) for c in text[start:end]]
            total = float(ratio[code[:-1], code[1:]].sum())
            if total >= max(MIN_RATIO, MIN_RATIO_PER_CHAR * (len(code) - 1)):
                found.append((start, 3, end))
    return found


def _scan(shared):
    ratio = shared.value

    def one(text: bytes) -> tuple:
        text = text.decode()
        known = known_spans(text)
        return ([{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in sorted(known + random_spans(text, ratio, known))],)

    return one


def find_secrets(docs: DataFrame, ratio: np.ndarray, result: str = "secrets") -> DataFrame:
    """``docs`` with a struct column ``result``, whose ``spans`` are the secrets by start, then kind.

    Offsets count code points.  A NULL or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratio)
    return docs.withColumn(result, per_text(partial(_scan, shared), "spans array<struct<start:int,end:int,kind:string>>")("text"))


def mask_secrets(docs: DataFrame, ratio: np.ndarray, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; overlapping ones by a single mask.  NULL stays NULL."""
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def make():
        scan = _scan(shared)

        def one(data: bytes) -> tuple:
            spans = scan(data)[0]
            text, parts, at = data.decode(), [], 0
            for span in spans:
                if span["start"] >= at:
                    parts += text[at : span["start"]], mask
                at = max(at, span["end"])
            return ("".join(parts) + text[at:],)

        return one

    masked = per_text(make, "text string")("text")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked["text"]))


def _joined(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, counted by known format, with all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    spans = F.col("secrets.spans")

    def count(kind: str):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs, train_ratio(labelled_strings(docs))).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_joined(F.filter(spans, lambda s: s["kind"] != "random")).cast("binary"), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )

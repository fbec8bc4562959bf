"""SimHash near-duplicates: documents whose fingerprints differ in few bits, linked into groups.

Two fingerprints within ``distance`` bits agree in at least one of ``distance + 1`` blocks of bits.  For
each block, fingerprints that agree in it meet in one partition; there a binary trie over the
other bits is joined with itself.  Pairs of trie nodes are followed from the top while their differing bits stay within
the budget.  Only distinct fingerprints take part, and each partition returns a forest of links, never all pairs of
a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelkit.llm.texts import lower_words, per_text, read_table
from panelkit.session import new_scratch_folder, scratch_root

BITS = 64
SEED = 42
FRONTIER = 1 << 20  # node pairs followed at a time


def fingerprint(words: list[bytes], shingle: int) -> int:
    """A bit is set if it is set in over half of the shingles' hashes; 0 without words."""
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array(list(map(xxh64_intdigest, shingles, repeat(SEED))), np.uint64)
    ones = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle: int, result: str = "fingerprint") -> DataFrame:
    """``docs`` with its texts' fingerprints as a signed 64-bit column ``result``.  NULL and empty texts have 0."""

    def make():
        return lambda text: ((fingerprint(lower_words(text), shingle) + (1 << 63)) % (1 << 64) - (1 << 63),)

    return docs.withColumn(result, per_text(make, "value long")("text")["value"])


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node linked with each node, directly or through others."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def trie_links(prints: np.ndarray, top: int, distance: int) -> np.ndarray:
    """Join a binary trie with itself: for each of the ascending ``prints``, the first one of its group.

    Only prints that share their ``top`` highest bits are compared.  A trie node is a range of the sorted
    prints.  Node pairs are followed down bit by bit, and left once they differ in more than ``distance`` bits or
    when all their prints are in one group already.
    """
    n = len(prints)
    root = np.arange(n)
    starts = np.flatnonzero(np.concatenate(([True], prints[1:] >> np.uint64(BITS - top) != prints[:-1] >> np.uint64(BITS - top))))
    ends = np.append(starts[1:], n)
    ones = [None] * BITS
    wide = ends - starts > 1
    none = np.zeros(int(wide.sum()), np.int8)
    stack = [(top, starts[wide], ends[wide], starts[wide], ends[wide], none)]
    while stack:
        depth, a, a_end, b, b_end, errors = stack.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack += [(depth, *(x[part] for x in (a, a_end, b, b_end, errors))) for part in (slice(half, None), slice(half))]
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(prints[x] ^ prints[y]) <= distance
            linked = _roots(n, np.concatenate((np.arange(n), x[near])), np.concatenate((root, y[near]))) if near.any() else root
            root = linked
        changes = np.concatenate(([0], np.cumsum(root[1:] != root[:-1]))) if n else root
        one_group = (root[a] == root[b]) & (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
        go = ~single & ~one_group
        a, a_end, b, b_end, errors = (x[go] for x in (a, a_end, b, b_end, errors))
        if not len(a):
            continue
        if ones[depth] is None:
            ones[depth] = np.concatenate(([0], np.cumsum(prints >> np.uint64(BITS - 1 - depth) & np.uint64(1), dtype=np.int64)))
        a_mid, b_mid = (end - (ones[depth][end] - ones[depth][start]) for start, end in ((a, a_end), (b, b_end)))
        other = a != b  # a node paired with itself needs its mixed pair only once
        pairs = [
            (a, a_mid, b, b_mid, errors, None), (a_mid, a_end, b_mid, b_end, errors, None),
            (a, a_mid, b_mid, b_end, errors + 1, None), (a_mid, a_end, b, b_mid, errors + 1, other),
        ]
        kept = []
        for lo, lo_end, hi, hi_end, e, which in pairs:
            ok = (lo < lo_end) & (hi < hi_end) & (e <= distance) & ~((lo == hi) & (lo_end - lo == 1))
            ok = ok if which is None else ok & which
            kept.append([x[ok] for x in (lo, lo_end, hi, hi_end, e)])
        stack.append((depth + 1, *(np.concatenate(x) for x in zip(*kept, strict=True))))
    return root


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """``a``, ``b``: links that connect all distinct ``fingerprint`` values within ``distance`` bits of one another."""
    blocks = distance + 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    turned = F.array(
        *[
            F.struct(
                F.lit(i).alias("block"),
                F.expr(f"shiftleft(fingerprint, {lo}) | shiftrightunsigned(fingerprint, {BITS - lo})" if lo else "fingerprint").alias("turned"),
            )
            for i, lo in enumerate(edges[:-1])
        ]
    )
    width = min(hi - lo for lo, hi in zip(edges, edges[1:], strict=False))
    rows = prints.select(F.inline(turned)).withColumn("top", F.shiftrightunsigned("turned", BITS - width))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        table = pa.Table.from_batches(found)
        block, value = table["block"].to_numpy(), table["turned"].to_numpy().view(np.uint64)
        for i, lo in enumerate(edges[:-1]):
            own = np.sort(value[block == i])
            root = trie_links(own, width, distance)
            far = np.flatnonzero(root != np.arange(len(own)))
            back = np.uint64(lo)
            a, b = ((x >> back | x << np.uint64(BITS - lo)) if lo else x for x in (own[far], own[root[far]]))
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return rows.repartition("block", "top").select("block", "turned").mapInArrow(link, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """``node``, ``root``: the smallest node that each linked node reaches, for links ``a``, ``b``.

    Alternates two steps until nothing changes: every node hands its larger neighbours its smallest neighbour, then
    its smaller ones.  The links never grow in number, and each round is stored in the shared checkpoint folder.
    """
    scratch_root(links.sparkSession)
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.filter("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
        links = small.select("l.*").filter("a != b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id``, ``root`` and the ``carry`` columns of every document.

    ``component_id`` is the smallest document id that a document reaches through near links, ``root`` the
    smallest fingerprint.  Documents with equal fingerprints are linked, those without words (fingerprint 0) included.  Repeated
    rows are kept; a NULL id takes part, but is never a component id unless its whole group has none.
    """
    scratch_root(docs.sparkSession)
    docs = with_fingerprint(docs.select("doc_id", "text", *carry), shingle).drop("text").checkpoint()
    prints = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected(near_links(prints.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    prints = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = prints.groupBy("root").agg(F.min("first").alias("component_id"))
    prints = prints.join(groups, "root").select("fingerprint", "component_id", "root")
    return docs.join(prints, "fingerprint").select("doc_id", "fingerprint", "component_id", "root", *carry)


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with only the document of smallest id from each near-duplicate group, and one of its rows if it is repeated.

    Rows are told apart by a number.  They are stored with it once, since a second read may number them otherwise.
    """
    row, path = "_row_in_table", new_scratch_folder(docs.sparkSession, "numbered-documents")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    docs = docs.sparkSession.read.parquet(path)
    groups = near_duplicates(docs, shingle, distance, (row,)).groupBy("root")
    first = groups.agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row)).alias("first"))
    return docs.join(first.select(f"first.{row}"), row, "left_semi").drop(row)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

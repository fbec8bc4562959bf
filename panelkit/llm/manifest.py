"""A Merkle manifest of a dataset: one root digest that proves for each row whether it is still the same.

Rows are leaves.  Each group of rows is a tree of its own, in the order of a key: every eight nodes in a row become their
digest, until one is left.  The groups' roots form the last tree in the same way.

Only the leaves and every third level are stored.  To prove a row, the missing nodes of its aligned subtree are computed again from
the stored nodes below them, give their siblings, and are dropped.  All of it is DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.texts import read_table
from panelkit.session import scratch_root

FANOUT = 8
LEVELS = 3  # levels from one stored level to the next
SUBTREE = FANOUT**LEVELS


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each written as its length in UTF-8 bytes, a colon and itself; NULL is a dash."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof: the digests before and after it, level by level."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _numbered(leaves: DataFrame) -> DataFrame:
    """``at``: the place of each leaf in its tree, from 0; ``total``: the leaves of the tree.

    Tasks sort a range of the leaves each; what earlier tasks hold of a tree is added from one count a task and tree.
    So no tree has to fit one task.
    """
    ranged = leaves.repartitionByRange("tree", "key", "digest").sortWithinPartitions("tree", "key", "digest")
    # The numbers are read twice, so they are fixed in the shared folder first.
    ranged = ranged.withColumn("id", F.monotonically_increasing_id()).checkpoint().withColumn("task", F.shiftright("id", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("id").alias("first")).select(
        "tree", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total")
    )
    return ranged.join(counts, ["tree", "task"]).select("tree", (F.col("id") + F.col("shift")).alias("at"), "total", "digest", "row")


def _parents(nodes: Column) -> Column:
    """The digests of every eight nodes in a row."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * FANOUT + 1, F.lit(FANOUT)), ""), 256))


def _subtrees(level: DataFrame) -> DataFrame:
    """A row for each aligned subtree below the next stored level, with its nodes computed again.

    ``level0`` holds the stored digests, ``level1`` to ``level3`` the ones above them.  A tree with one node left has no further levels.
    """
    found = level.groupBy("tree", F.expr(f"at div {SUBTREE}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes"), F.first("total").alias("total")
    ).withColumn("level0", F.col("nodes.digest"))
    for height in range(LEVELS):
        below = F.col(f"level{height}")
        found = found.withColumn(f"level{height + 1}", F.when(F.col("total") > FANOUT**height, _parents(below)).otherwise(below))
    return found


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and every third level above them, up to the one where each tree has a single node."""
    levels = [leaves]
    while (levels[-1].agg(F.max("total")).first()[0] or 0) > 1:
        levels.append(_subtrees(levels[-1]).select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("total") / SUBTREE).alias("total"), F.col(f"level{LEVELS}")[0].alias("digest"), F.lit(0).alias("row")
        ).checkpoint())
    return levels


def _siblings(place: Column) -> Column:
    """The steps of a proof inside a subtree, for its node at ``place``: the digests before and after it in its run of eight, level by level."""
    steps = []
    for height in range(LEVELS):
        nodes, at = F.col(f"level{height}"), F.floor(place / FANOUT**height).cast("int")
        start = at - at % FANOUT
        steps.append(F.when(F.col("total") > FANOUT**height, F.struct(
            F.array_join(F.slice(nodes, start + 1, at - start), "").alias("before"),
            F.array_join(F.slice(nodes, at + 2, start + FANOUT - 1 - at), "").alias("after"),
        )))
    return F.filter(F.array(*steps), lambda step: step.isNotNull())


def _prove(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``tree``, ``at``, ``digest``, ``row`` and ``proof`` of every leaf, from the proofs of the trees' ``roots`` downwards; their further columns stay."""
    kept = [c for c in roots.columns if c not in ("tree", "at", "digest", "row", "proof")]
    above = roots.select("tree", F.lit(0).cast("long").alias("at"), "proof", *kept)
    if len(levels) == 1:
        return levels[0].join(above, ["tree", "at"]).select("tree", "at", "digest", "row", "proof", *kept)
    for level in levels[-2::-1]:
        subtrees = _subtrees(level).join(above.withColumnRenamed("at", "block"), ["tree", "block"])
        above = subtrees.select("tree", *kept, F.inline(F.transform("nodes", lambda node, place: F.struct(
            node["at"].alias("at"), node["digest"].alias("digest"), node["row"].alias("row"), F.concat(_siblings(place), "proof").alias("proof")
        ))))
    return above


def inclusion_proofs(docs: DataFrame, digest: Column, group: str = "lang", key: str = "doc_id", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of each row with its ``leaf``, its group's ``subroot``, the ``root`` and its ``proof``.

    ``digest`` makes the leaves; trees are the values of ``group``, NULL first, with leaves in the order of ``key``, NULL first, and equal keys in the
    order of their digests.  The proof lists for each level the siblings before and after, as joined hexadecimal digests; :func:`fold` follows it.
    Repeated rows are leaves each.  An empty table gives no rows.  Other columns of ``docs`` play no part, whatever their names.
    """
    scratch_root(docs.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(key).alias("key"), digest.alias("digest"), F.struct(*keep).alias("row")).checkpoint()
    levels = _stored_levels(_numbered(leaves).checkpoint())
    trees = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row"))
    top = _stored_levels(_numbered(trees).checkpoint())
    root = top[-1].select("tree", F.col("digest").alias("root"), F.expr("array_repeat(named_struct('before', '', 'after', ''), 0)").alias("proof"))
    subroots = _prove(top, root).select(F.col("row.tree").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _prove(levels, subroots).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document of a folder, and show that a changed text is found out: those whose id's checksum divides by 3 are lower-cased first."""
    docs = read_table(spark, folder, "documents")
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, lowered).otherwise(F.col("text"))
    docs = docs.select("doc_id", "lang", row_digest(*rest, F.col("text")).alias("leaf"), row_digest(*rest, changed).alias("seen"))
    proofs = inclusion_proofs(docs, F.col("leaf"), keep=["doc_id", "seen"])
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold(F.col("seen"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

"""Merkle manifest of a document table: one digest for all of it, and a proof for every row.

The rows of each source form a tree, and the tops of these trees form one more,
whose top stands for the whole table. The nodes of a level are numbered. The
first node of each run of siblings computes the numbers of its siblings from
their slots, finds them with a join, and emits the parent. The way back down
gives each row the digests beside its path: with them alone, anyone can check
the row against the manifest's root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.shared import stored

ARITY = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, as lower-case hex text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(row: str | None = None) -> Column:
    """Digest of a document, given by its columns or by the struct column ``row``."""
    def field(name: str) -> Column:
        value = F.col(f"{row}.{name}" if row else name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    return digest(*map(field, FIELDS))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their number ``at`` in the group, its ``size`` and a number ``tree`` that orders the groups.

    Rows are sorted into ranges; each range of a group then only needs to know
    how many rows of the group come before, so no group has to fit in a task.
    """
    keys = [F.col(c).asc_nulls_first() for c in [group, *order]]
    ranged = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "seq", F.monotonically_increasing_id()).withColumn("range", F.shiftright("seq", 33)))
    whole = Window.partitionBy(group)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    places = stored(ranged.groupBy(group, "range").agg(F.min("seq").alias("first"), F.count("*").alias("n")).select(
        F.col(group).alias("of"), F.col("range").alias("in"), F.min("first").over(whole).alias("tree"),
        F.sum("n").over(whole).alias("size"), (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (ranged.join(places, ranged[group].eqNullSafe(places["of"]) & (ranged["range"] == places["in"]))
            .withColumn("at", F.col("seq") + F.col("shift")).drop("seq", "range", "of", "in", "shift"))


def grow(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``nodes``, as runs of siblings, and the trees' tops.

    A tree that is down to one node hands it on unchanged.
    """
    levels = []
    size = nodes.agg(F.max("size")).first()[0] or 0
    while not levels or size > 1:
        about = [c for c in nodes.columns if c not in ("tree", "at", "size")]
        wanted = (nodes.where(F.col("at") % arity == 0)
                  .select("tree", "size", (F.col("at") / arity).cast("long").alias("run"),
                          F.explode(F.sequence("at", F.least(F.col("at") + arity, "size") - 1)).alias("at")))
        runs = stored(wanted.join(nodes.drop("size"), ["tree", "at"]).groupBy("tree", "run").agg(
            F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("at", *about))).alias("siblings")))
        levels.append(runs)
        digests = F.col("siblings.digest")
        nodes = runs.select(
            "tree", F.col("run").alias("at"), F.ceil(F.col("size") / arity).alias("size"),
            F.when(F.col("size") > 1, digest(F.array_join(digests, ""))).otherwise(digests[0]).alias("digest"))
        size = -(-size // arity)
    return levels, nodes.select("tree", "digest")


def descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes of the lowest level with the columns of ``tops`` and the ``path`` from the node to the root.

    A step of the path holds the digests to the ``left`` and to the ``right`` of it.
    """
    above = tops.withColumn("run", F.lit(0).cast("long"))
    given = [c for c in tops.columns if c not in ("tree", "path")]
    for runs in reversed(levels):
        digests, slot = F.col("siblings.digest"), F.col("slot")
        beside = F.struct(F.array_join(F.slice(digests, 1, slot), "").alias("left"),
                          F.array_join(F.slice(digests, slot + 2, F.size(digests)), "").alias("right"))
        below = (runs.join(above, ["tree", "run"]).select("*", F.posexplode("siblings").alias("slot", "node"))
                 .withColumn("path", F.when(F.col("size") > 1, F.array_prepend("path", beside)).otherwise(F.col("path"))))
        above = below.select("tree", F.col("node.at").alias("run"), "path", *given)
    return below.select("node.*", "path", *given)


def manifest(docs: DataFrame, keep: list[str] | None = None, arity: int = ARITY) -> DataFrame:
    """Digest, proof path and roots of every row of ``docs``.

    A row's ``leaf`` is the digest of ``doc_id``, ``source``, ``lang``,
    ``n_chars`` and ``text``, each with its length in front, so that a null
    differs from an empty text. Rows are ordered by source and doc_id, nulls
    first, and rows that repeat a doc_id by their leaf. Every ``arity`` nodes
    get a parent until one is left: the source's ``subroot``; the subroots give
    the ``root`` in the same way. Texts are hashed whole. An empty table gives
    an empty result; further columns are ignored, but for those in ``keep``.

    Returns ``doc_id, leaf, subroot, root, path`` and the kept columns.
    """
    rows = docs.select("doc_id", "source", row_digest().alias("digest"), F.struct(F.lit(0), *(keep or [])).alias("kept"))
    levels, tops = grow(numbered(rows, "source", ["doc_id", "digest"]).drop("source"), arity)
    sources = numbered(tops.select(F.lit(0).alias("all"), F.col("tree").alias("of_tree"), "digest"), "all", ["of_tree"])
    upper, top = grow(sources.drop("all"), arity)
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    subroots = descend(upper, top.select("tree", F.col("digest").alias("root"), no_steps.alias("path")))
    crown = subroots.select(F.col("of_tree").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return descend(levels, crown).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", *(F.col(f"kept.{c}") for c in keep or []))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def audit(docs: DataFrame, copy: str, arity: int = ARITY) -> DataFrame:
    """Check another copy of each row against the manifest of ``docs``.

    The struct column ``copy`` holds the row as it was received, with the
    fields that the digest covers. Returns ``doc_id, leaf, subroot, root``,
    ``proof_sha256`` (digest of all digests beside the path), ``folded_root``
    (what the received row leads to) and ``verified`` (whether it is the root).
    For nulls, repeated rows and empty tables see ``manifest``.
    """
    found = manifest(docs.withColumn("received", row_digest(copy)), ["received"], arity)
    beside = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return (found.withColumn("folded_root", fold(F.col("received"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", digest(beside).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))

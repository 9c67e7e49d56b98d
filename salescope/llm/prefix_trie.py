"""Prefix trie of conversations: every shared beginning once, with what sharing it saves.

A conversation is the sequence of its turns' hashes. All sequences start in one
container under the trie's root. A container too large for a task bursts: the
conversations that go on with the same turn get a head of their own, at the last
turn that they all share, until every container is small. The containers are
spread over the tasks, sorted, and swept into nodes; few nodes lie above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import stored

# Turns of different conversations that one container may hold.
CONTAINER_TURNS = 100_000
# Conversation ids that are joined into one text at a time.
IDS_AT_ONCE = 10_000
HASH = 16
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
COLUMNS = [c.split()[0] for c in NODE.split(", ")]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation as the joined hashes of its turns (``path``) and the words of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    entry = F.struct("turn", role.alias("role"), F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
                     .alias("hash"), F.regexp_count(text, F.lit(r"[^ \x09-\x0D]+")).alias("words"))
    entries = turns.select("conv_id", entry.alias("entry"))
    if conversations is not None:
        entries = entries.unionByName(conversations.select("conv_id", F.lit(None).alias("entry")))
    return (entries.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.hash", "")).alias("path"), F.col("turns.words").alias("words")))


def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal neighbours as one row, with their ids as text."""
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id", "words")))
        out = []
        for path, group in groupby(rows, key=lambda r: r[0]):
            group = list(group)
            for at in range(0, len(group), IDS_AT_ONCE):
                part = group[at:at + IDS_AT_ONCE]
                out.append({"path": path, "conv_id": part[0][1], "words": part[0][2], "n": len(part),
                            "ids": ",".join(str(r[1]) for r in part)})
        yield pa.RecordBatch.from_pylist(out, JOINED)


def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal neighbours as one row, with the digest of all their ids."""
    rows = (row for batch in batches for row in batch.to_pylist())
    out = []
    for path, group in groupby(rows, key=lambda r: r["path"]):
        first = next(group)
        n, ends = first["n"], hashlib.sha256(first["ids"].encode())
        for row in group:
            n += row["n"]
            ends.update(b"," + row["ids"].encode())
        out.append({"path": path, "conv_id": first["conv_id"], "words": first["words"], "n": n, "ends": ends.hexdigest()})
        if len(out) == IDS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(out, DISTINCT)
            out = []
    yield pa.RecordBatch.from_pylist(out, DISTINCT)


SEQUENCE = [("path", pa.binary()), ("conv_id", pa.int64()), ("words", pa.list_(pa.int32())), ("n", pa.int64())]
JOINED, DISTINCT = pa.schema([*SEQUENCE, ("ids", pa.string())]), pa.schema([*SEQUENCE, ("ends", pa.string())])


def distinct_sequences(found: DataFrame) -> DataFrame:
    """Different sequences with their number ``n``, smallest ``conv_id`` and the digest of their ids.

    Copies of one conversation may be spread over many tasks, which join their
    ids; only the digest itself is made in one place, from a stream of texts.
    """
    columns = "path binary, conv_id long, words array<int>, n long"
    return (found.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .mapInArrow(join_ids, f"{columns}, ids string")
            .repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(hash_ids, f"{columns}, ends string"))


def prefix(path: str, depth: Column | str) -> Column:
    """The first ``depth`` turns of ``path``."""
    return F.substring(F.col(path), F.lit(1), (F.col(depth) if isinstance(depth, str) else depth) * HASH)


def burst(found: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Sequences with the head of their container, and all heads.

    ``line`` holds the depths of the heads above a sequence, from the root to
    its own; ``head_conv`` is the smallest conversation under that one.
    """
    root = found.agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n")).where("n > 0").select(
        F.lit(b"").alias("head"), F.lit(None).cast("long").alias("parent_conv"), F.array(F.lit(0)).alias("line"),
        "conv_id", "n", F.array().cast("array<int>").alias("words"))
    heads, new = [], stored(root)
    smallest = new.select("conv_id").first()
    rows = found.select("*", F.array(F.lit(0)).alias("line"), F.lit(smallest and smallest[0]).cast("long").alias("head_conv"))
    turns = F.octet_length("path") / HASH
    while new.take(1):
        heads.append(new)
        rows = rows.withColumn("next", prefix("path", F.element_at("line", -1) + 1))
        groups = rows.groupBy("next").agg(
            F.min("path").alias("low"), F.max("path").alias("high"), F.count("*").alias("different"),
            F.sum(turns - F.element_at("line", -1)).alias("turns"), F.first("line").alias("line"), F.min("conv_id").alias("conv_id"),
            F.sum("n").alias("n"), F.first("words").alias("words"), F.first("head_conv").alias("parent_conv"))
        # The first turn in which the outermost sequences differ ends what all have in common.
        same = F.transform(F.sequence(F.lit(1), (F.least(F.octet_length("low"), F.octet_length("high")) / HASH).cast("int")),
                           lambda i: F.substring(F.col("low"), (i - 1) * HASH + 1, F.lit(HASH))
                           == F.substring(F.col("high"), (i - 1) * HASH + 1, F.lit(HASH)))
        common = F.array_position(same, False).cast("int") - 1
        new = stored(groups.where((F.col("different") > 1) & (F.col("turns") > most))
                     .withColumn("common", F.when(common < 0, F.size(same)).otherwise(common))
                     .select("next", prefix("low", "common").alias("head"), "parent_conv", F.array_append("line", F.col("common")).alias("line"),
                             "conv_id", "n", F.slice("words", 1, F.col("common")).alias("words")))
        deeper = new.select("next", F.col("line").alias("new_line"), F.col("conv_id").alias("new_conv"))
        rows = rows.join(deeper, "next", "left").select(
            *found.columns, F.coalesce("new_line", "line").alias("line"), F.coalesce("new_conv", "head_conv").alias("head_conv"))
    rows = rows.withColumn("next", prefix("path", F.element_at("line", -1) + 1))
    all_heads = heads[0] if heads else new
    for more in heads[1:]:
        all_heads = all_heads.unionByName(more.drop("next"))
    return rows.withColumn("depth", F.element_at("line", -1)), all_heads


class Node:
    """A node whose subtree is still being read."""

    def __init__(self, words: int = 0):
        self.words, self.conv_id, self.n, self.ends = words, None, 0, NO_ENDS
        self.children, self.leaves, self.saved = 0, 0, 0
        self.rows: list[list] = []  # children, which wait for this node's smallest conversation

    def add(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of whole containers, and for each head what its containers in this task add up to."""
    heads: dict[bytes, Node] = {}
    open_nodes: list[Node] = []  # from the head down to the last sequence's end
    last, top, out = b"", 0, []

    def close(depth: int) -> None:
        while len(open_nodes) - 1 > depth - top:
            node, parent = open_nodes.pop(), open_nodes[-1]
            for row in node.rows:
                row[2] = node.conv_id
            out.extend(node.rows)
            saved, leaves = node.saved + (node.n - 1) * node.words, max(node.leaves, 1)
            row = [node.conv_id, top + len(open_nodes), None, node.n, node.children, leaves, saved, node.ends, None]
            if len(open_nodes) == 1:
                row[2] = parent.conv_id
                out.append(row)
            else:
                parent.rows.append(row)
                parent.add(node.conv_id, node.n)
            parent.children += 1
            parent.leaves += leaves
            parent.saved += saved

    def batch(rows: list[list]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 9
        kinds = [pa.int64()] * 7 + [pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*COLUMNS, "head"])

    for rows in batches:
        for path, conv_id, words, n, ends, depth, head_conv in zip(*(rows.column(c).to_pylist() for c in (
                "path", "conv_id", "words", "n", "ends", "depth", "head_conv"))):
            head = path[:depth * HASH]
            if not open_nodes or heads.get(head) is not open_nodes[0]:
                close(top)
                top = depth
                open_nodes = [heads.setdefault(head, Node())]
                open_nodes[0].conv_id = head_conv
            else:
                same = top
                while path[same * HASH:(same + 1) * HASH] == last[same * HASH:(same + 1) * HASH]:
                    same += 1
                close(same)
            open_nodes += [Node(w) for w in words[top + len(open_nodes) - 1:]]
            if len(open_nodes) > 1:
                open_nodes[-1].add(conv_id, n)
            open_nodes[-1].ends = ends
            last = path
            if len(out) > IDS_AT_ONCE:
                yield batch(out)
                out = []
    close(top)
    out += [[None, None, None, None, h.children, h.leaves, h.saved, h.ends, head] for head, h in heads.items()]
    yield batch(out)


def head_nodes(heads: DataFrame, parts: DataFrame) -> DataFrame:
    """The nodes at and directly above the heads, from the sums of the containers below them."""
    depth, over = F.element_at("line", -1), F.try_element_at("line", F.lit(-2))
    spared = lambda words: F.aggregate(words, F.lit(0).cast("long"), lambda total, w: total + w) * (F.col("n") - 1)
    own = parts.groupBy("head").agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")),
                                    F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))).alias("ends"))
    heads = (heads.join(own, "head", "left").fillna(0, ["n_children", "n_leaves", "saved_tokens"])
             .withColumn("depth", depth).withColumn("from", F.coalesce(over + 1, F.lit(0)))
             .withColumn("chain", spared(F.slice("words", F.greatest("from", F.lit(1)), F.size("words")))))
    below = (heads.select("head", "depth", "chain", "n_children", "n_leaves", "saved_tokens", over.alias("over"), F.explode("line").alias("above"))
             .groupBy(prefix("head", "above").alias("head")).agg(
                 F.sum("n_leaves").alias("leaves"), F.sum(F.when(F.col("above") == F.col("depth"), F.col("n_children")).when(
                     F.col("above") == F.col("over"), 1).otherwise(0)).alias("children"),
                 F.sum(F.col("saved_tokens") + F.when(F.col("above") < F.col("depth"), F.col("chain")).otherwise(0)).alias("saved")))
    last = F.col("at") == F.col("depth")
    return heads.join(below, "head").withColumn("at", F.explode(F.sequence("from", "depth"))).select(
        "conv_id", F.col("at").cast("long").alias("depth"),
        F.when(F.col("at") == F.col("from"), F.col("parent_conv")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.when(last, F.col("children")).otherwise(1).alias("n_children"),
        F.greatest("leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved") + spared(F.slice("words", F.greatest("at", F.lit(1)), F.size("words")))).alias("saved_tokens"),
        F.coalesce(F.when(last, F.col("ends")), F.lit(NO_ENDS)).alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """All different beginnings of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, null first, and where it repeats by role and
    content. A null role or text counts as empty; rows without a conv_id belong
    to no conversation. ``conversations`` may add the ids of conversations that
    have no turns. Texts are compared whole. An empty table gives an empty
    result; further columns are ignored.

    Returns a row per node, which is a sequence of ``depth`` turns, from the
    empty one: the smallest ``conv_id`` that starts with it, the parent's
    (``parent_conv_id``), how many start with it (``n_convs``), ``n_children``,
    the childless nodes of its subtree (``n_leaves``), the words that its
    subtree saves if every node is stored or computed once (``saved_tokens``),
    and the SHA-256 of the ascending, comma-joined ids that end there.
    """
    found = stored(distinct_sequences(stored(sequences(turns, conversations))))
    rows, heads = burst(found, container_turns)
    swept = stored(rows.repartition("next").sortWithinPartitions("next", "path").drop("next", "line")
                   .mapInArrow(sweep, f"{NODE}, head binary"))
    return swept.where("head is null").drop("head").unionByName(head_nodes(heads.drop("next"), swept.where("head is not null")))

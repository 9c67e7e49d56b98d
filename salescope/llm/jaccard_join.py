"""Near-duplicate documents: a Jaccard self-join on word n-grams.

MinHash signatures are cut into bands, each hashed to one label. Two texts are
compared if they share any label; the bands are as long as the wanted recall of
pairs at the threshold allows, the same for all texts. Texts
that meet, directly or through others, form a candidate group, and within each
group every pair is verified exactly.

Hot groups: equal texts are merged into one first. A group of many different
texts is split into blocks of bounded size; each task compares two blocks and
returns link counts and a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.shared import cut, slices
from salescope.llm.words import mix, powers, shingles, text_keys, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 20
LONGEST_PREFIX = 8
TARGET_RECALL = 0.999
# n-grams and texts in one block of a candidate group: bound the memory of a comparison.
BLOCK_SHINGLES = 1 << 19
BLOCK_TEXTS = 2048


def prefix_depth(threshold: float, trees: int = TREES, longest: int = LONGEST_PREFIX,
                 recall: float = TARGET_RECALL) -> int:
    """The most values a band may have so that pairs at ``threshold`` still meet with ``recall``."""
    depth = longest
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def signer(width: int, trees: int, depth: int):
    """Function from batches of (doc_id, text) to text keys and band labels."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = (mix(np.arange(1, trees * depth + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        place = powers(0xD1342543DE82EF95, depth + 1)[1:]
        for batch in slices(batches, "text"):
            words, at = word_hashes(batch.column("text").to_pylist())
            grams, offsets = shingles(words, at, width)
            size = np.diff(offsets)
            full = np.flatnonzero(size)
            least = np.zeros((trees * depth, len(full)), np.uint64)
            if len(full):
                low = grams.astype(np.uint32)
                for i, factor in enumerate(odd):
                    least[i] = np.minimum.reduceat(low * factor, offsets[:-1][full])
            labels = np.zeros((len(size), trees), np.uint64)
            for tree in range(trees):
                path = (mix(least[tree * depth:(tree + 1) * depth]) * place[:, None]).sum(axis=0, dtype=np.uint64)
                labels[full, tree] = mix(path + np.uint64(tree))
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(np.where(size > 0, trees, 0)))), pa.int32()),
                pa.array(labels[full].reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(text_keys(words, at).view(np.int64)), pa.array(size, pa.int64()), lists],
                ["doc_id", "text_key", "n_grams", "labels"])

    return sign


def set_reader(width: int):
    """Function that adds its sorted n-gram set to each representative text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, at = word_hashes(batch.column("text").to_pylist())
            grams, offsets = shingles(words, at, width)
            same = text_keys(words, at).view(np.int64) == batch.column("text_key").to_numpy()
            sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            kept = batch.drop_columns(["text"]).append_column("grams", pa.array(sets, pa.binary()))
            yield kept.filter(pa.array(same))

    return read


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of ``left`` with every set of ``right``."""
    out = np.zeros((len(left), len(right)), np.float32)
    values = np.concatenate(left + right)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    ends = np.append(starts[1:], len(values))
    # Owners ascend within a value, so those of the left side come first.
    n_left = np.add.reduceat((owner < len(left)).astype(np.int64), starts)
    n_right = (ends - starts) - n_left
    shared = np.flatnonzero((n_left > 0) & (n_right > 0))
    common = n_left[shared] * n_right[shared] > len(left) * len(right) / 512
    # Values that many sets hold: as columns of two 0/1 matrices.
    many = shared[common]
    for k in range(0, len(many), 1024):
        part = many[k:k + 1024]
        a, b = np.zeros((len(left), len(part)), np.float32), np.zeros((len(part), len(right)), np.float32)
        for column, v in enumerate(part):
            middle = starts[v] + n_left[v]
            a[owner[starts[v]:middle], column] = 1
            b[column, owner[middle:ends[v]] - len(left)] = 1
        out += a @ b
    # Values that few hold: pair by pair.
    few = shared[~common]
    pairs = n_left[few] * n_right[few]
    for part in np.array_split(np.arange(len(few)), 1 + int(pairs.sum()) // (1 << 22)):
        v = np.repeat(few[part], pairs[part])
        k = np.arange(len(v)) - np.repeat(np.cumsum(pairs[part]) - pairs[part], pairs[part])
        a = owner[starts[v] + k // n_right[v]]
        b = owner[starts[v] + n_left[v] + k % n_right[v]] - len(left)
        np.add.at(out, (a, b), 1)
    return out


def forest(linked: np.ndarray, inside: bool) -> list[tuple[int, int]]:
    """Edges that connect all that ``linked`` connects; one per column or row reached."""
    edges = []
    n_rows = linked.shape[0]
    rows, columns = np.ones(n_rows, bool), np.ones(linked.shape[1], bool)
    for start in range(n_rows):
        if not rows[start]:
            continue
        rows[start] = False
        todo = [start]
        while todo:
            row = todo.pop()
            new = np.flatnonzero(linked[row] & columns)
            columns[new] = False
            for column in new:
                edges.append((row, int(column)))
                reached = np.array([column]) if inside else np.flatnonzero(linked[:, column] & rows)
                reached = reached[rows[reached]]
                rows[reached] = False
                if not inside:
                    edges += [(int(r), int(column)) for r in reached]
                todo += reached.tolist()
    return edges


def verifier(threshold: float):
    """Function that compares all texts of one pair of blocks exactly."""

    def verify(table: pa.Table) -> pa.Table:
        keys, first = np.unique(table.column("text_key").to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        block, copies = table.column("block").to_numpy(), table.column("copies").to_numpy()
        sets = [np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()]
        sizes = np.array([len(s) for s in sets], np.float64)
        a, b = np.flatnonzero(block == i), np.flatnonzero(block == j)
        if not len(a) or not len(b):
            return pa.table({"text_key": pa.array([], pa.int64()), "links": pa.array([], pa.int64()),
                             "other": pa.array([], pa.int64())})
        both = overlaps([sets[k] for k in a], [sets[k] for k in b]).astype(np.float64)
        linked = both * (1 + threshold) >= threshold * (sizes[a][:, None] + sizes[b][None, :]) * (1 - 1e-12)
        edges = forest(linked, i == j)
        if i == j:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(keys), np.int64)
        links[a] += linked @ copies[b]
        if i != j:
            links[b] += linked.T @ copies[a]
        ends = [(keys[a[x]], keys[b[y]]) for x, y in edges if keys[a[x]] != keys[b[y]]]
        some = np.flatnonzero(links)
        return pa.table({
            "text_key": pa.array(np.concatenate((keys[some], np.array([x for x, _ in ends], np.int64))), pa.int64()),
            "links": pa.array(np.concatenate((links[some], np.zeros(len(ends), np.int64))), pa.int64()),
            "other": pa.array([None] * len(some) + [int(y) for _, y in ends], pa.int64())})

    return verify


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS,
                      trees: int = TREES, recall: float = TARGET_RECALL) -> DataFrame:
    """Class and number of links of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if the Jaccard similarity of their sets of
    ``width``-word runs is at least ``threshold``; a text shorter than that
    counts as one run. Classes are the connected components of the links.

    Returns ``doc_id, text_key, class_id, links, keeper``: ``class_id`` is the
    least doc_id of the class (null if all are null), ``links`` the number of
    other rows linked to this one, copies included. ``keeper`` marks the rows that carry
    the one text of the class that stays; repeated rows of it are all marked.
    Null and wordless texts are linked to nothing and keep themselves. Rows of
    an empty table give an empty result; further columns are ignored.
    """
    depth = prefix_depth(threshold, trees, recall=recall)
    rows = cut(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        signer(width, trees, depth), "doc_id long, text_key long, n_grams long, labels array<long>"))
    texts = cut(rows.where("n_grams > 0").groupBy("text_key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"),
        F.max("n_grams").alias("n_grams"), F.first("labels").alias("labels")))

    nodes = texts.select("text_key", F.explode("labels").alias("label"))
    shared = nodes.groupBy("label").agg(F.min("text_key").alias("b"), F.max("text_key").alias("most")).where("b != most")
    met = connected_components(nodes.join(shared, "label").select(F.col("text_key").alias("a"), "b"))

    members = met.withColumnRenamed("node", "text_key").join(texts.drop("labels"), "text_key")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_grams") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_TEXTS))
        .cast("int").alias("n_blocks"))
    members = members.join(blocks, "component").withColumn(
        "block", F.pmod(F.xxhash64("text_key"), F.col("n_blocks")).cast("int")).drop("n_grams")
    named = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    fetched = named.join(members, F.col("id").eqNullSafe(F.col("doc_id")))
    sets = fetched.select("text", "text_key", "copies", "component", "n_blocks", "block").mapInArrow(
        set_reader(width), "text_key long, copies long, component long, n_blocks int, block int, grams binary")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    found = cut(sets.withColumn("o", other)
                .withColumn("i", F.least("block", "o")).withColumn("j", F.greatest("block", "o"))
                .select("component", "i", "j", "block", "text_key", "copies", "grams")
                .groupBy("component", "i", "j")
                .applyInArrow(verifier(threshold), "text_key long, links long, other long"))

    classes = connected_components(found.where("other is not null").select(
        F.col("text_key").alias("a"), F.col("other").alias("b")))
    links = found.where("other is null").groupBy("text_key").agg(F.sum("links").alias("links"))
    info = (texts.select("text_key", "copies", "doc_id")
            .join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
            .join(links, "text_key", "left")
            .withColumn("component", F.coalesce("component", "text_key")))
    heads = info.groupBy("component").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("head"))
    info = info.join(heads, "component").select(
        "text_key", F.col("head.doc_id").alias("class_id"), F.col("head.text_key").alias("head_key"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return rows.select("doc_id", "text_key", "n_grams").join(info, "text_key", "left").select(
        "doc_id", "text_key",
        F.when(F.col("n_grams") == 0, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.when(F.col("n_grams") == 0, True).otherwise(
            (F.col("text_key") == F.col("head_key")) & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("keeper"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each class of near duplicates; columns stay as they are.

    Of repeated rows of that document one stays. Null and wordless texts stay.
    """
    found = similar_documents(docs, **options)
    keepers = found.where("keeper").groupBy("doc_id", "text_key", "class_id").agg(F.count(F.lit(1)).alias("n"))
    # Texts are told apart by a raw hash, since one doc_id may stand for several.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), "text")
    keyed = rows.mapInArrow(keyer, rows.drop("text").schema.add("key", "long").add("wordless", "boolean"))
    kept = keyed.join(keepers, keyed.id.eqNullSafe(keepers.doc_id) & (F.col("key") == F.col("text_key"))).select("row", "wordless", "key", "n")
    single = kept.where("wordless or n = 1").select("row.*")
    return single.unionByName(kept.where("not wordless and n > 1").groupBy(
        "key", F.col("row.doc_id").alias("id")).agg(F.first("row").alias("row")).select("row.*"))


def keyer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text by its key and by whether it has no word."""
    for batch in slices(batches, "text"):
        words, at = word_hashes(batch.column("text").to_pylist())
        yield batch.drop_columns(["text"]).append_column("key", pa.array(text_keys(words, at).view(np.int64))).append_column(
            "wordless", pa.array(np.diff(at) == 0))

"""Removal of lines that repeat earlier lines, by an exact set-similarity join.

A line is the set of its words. Its words are ordered from rare to frequent,
and two lines can only be similar if they share one of the first few: this
prefix is all that is shuffled. Pairs that share a prefix word pass a length, a
position and a parity filter, none of which loses a similar pair. A longer
parity of each line then sorts out most of the rest, so that hardly any words
travel in vain when the Jaccard similarity is computed.

Texts are read once: the word sets of different lines are stored as hashes, and
all later steps read those. Hot groups: each task sends equal lines once. A word
that more lines hold than fit in a task is split into blocks that meet in pairs.
A line needs only one earlier match to go, so it stops looking after a few that
are all but sure, and the likeliest is verified first; lines for which none of
these holds are looked up again among all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import slices, stored, whole_groups
from salescope.llm.words import mix, sum_by, word_hashes

THRESHOLD = 0.8
# Only lines without any word, such as blank ones and rules, are never compared: they structure a text.
MIN_WORDS = 1
# Counters of the word frequencies, by the first bits of a word's hash; words that share one only share their place in the order.
COUNTER_BITS = 22
REST_BITS = 32 - COUNTER_BITS
# Lines with a common prefix word that are compared in one task.
BLOCK_LINES = 4096
SURE_CANDIDATES = 2
LONGEST_COUNT = (1 << 31) - 1
# Prefix words that are sent and compared together, on average.
BUCKET_POSTINGS = 100_000
# Places in the tables that mark lines by key; other lines with the same mark do no harm.
MARKS = 1 << 22
LAST = (1 << 63) - 1
# Columns of 64 bits that stand for a line's words when a pair is looked at more closely.
PARITIES = [f"parity_{i}" for i in range(4)]
# A line's entry under one of its prefix words.
POSTING = np.dtype([("word", "<u4"), ("line_key", "<i8"), ("parity", "<i8"), ("doc_id", "<i8"), ("line", "<i4"), ("size", "<i4"),
                    ("place", "<i4"), ("open", "?")])


def line_sets(texts: list[str | None], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word sets of all lines of some texts that have at least ``least`` different words.

    Returns the text and the line number of each, its words' 32-bit hashes,
    line by line, and the offsets where each line begins.
    """
    split = [(t or "").split("\n") for t in texts]
    per_text = np.array([len(s) for s in split], np.int64)
    owner = np.repeat(np.arange(len(split)), per_text)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    words, at = word_hashes([line for s in split for line in s])
    line = np.repeat(np.arange(len(owner), dtype=np.uint64) << np.uint64(32), np.diff(at))
    tokens = np.sort(line | words >> np.uint64(32))
    tokens = tokens[np.concatenate(([True], tokens[1:] != tokens[:-1]))] if len(tokens) else tokens
    line = (tokens >> np.uint64(32)).astype(np.int64)
    size = np.bincount(line, minlength=len(owner))
    kept = size >= least
    return owner[kept], number[kept], tokens[kept[line]].astype(np.uint32), np.concatenate(([0], np.cumsum(size[kept])))


def binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two ``offsets``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer((offsets * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``binary`` for word sets."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False) // 4
    start = np.frombuffer(column.buffers()[1], np.int32)[column.offset] if len(column) else 0
    offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    return np.frombuffer(column.buffers()[2] or b"", np.uint32, int(offsets[-1]), int(start)), offsets


def surveyor(least: int):
    """Function that lists all lines, different ones with their words, and beside them word counts."""

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        names = ["doc_id", "line", "line_key", "words", "counter", "n"]
        first: dict[int, tuple[int, int]] = {}
        for batch in slices(batches, "text"):
            owner, number, tokens, offsets = line_sets(batch.column("text").to_pylist(), least)
            keys = mix(sum_by(mix(tokens.astype(np.uint64)), offsets)).view(np.int64)
            docs = batch.column("doc_id").fill_null(LAST).to_numpy()[owner]
            # The words of a copy are worth sending only if it stands earlier than all copies before.
            new = np.zeros(len(keys), bool)
            for i, (key, place) in enumerate(zip(keys.tolist(), zip(docs.tolist(), number.tolist()))):
                if place < first.get(key, (LAST, LAST)):
                    first[key] = place
                    new[i] = True
            counts += np.bincount(tokens[np.repeat(new, np.diff(offsets))] >> np.uint32(REST_BITS), minlength=len(counts))
            n = len(owner)
            words = pc.if_else(pa.array(new), binary(tokens, offsets), pa.nulls(n, pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs), pa.array(number, pa.int32()), pa.array(keys), words, pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())], names)
        used = np.flatnonzero(counts)
        n = len(used)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()),
             pa.array(used, pa.int32()), pa.array(counts[used])], names)

    return survey


def ranked_words(batch: pa.RecordBatch, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word sets of a batch, each word's hash led by the rank of its counter, and their offsets."""
    tokens, offsets = hashes(batch.column("words"))
    rank = order[tokens >> np.uint32(REST_BITS)] << np.uint32(REST_BITS)
    return rank | tokens & np.uint32((1 << REST_BITS) - 1), offsets


def prefixes(tokens: np.ndarray, offsets: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rarest words of each line, one of which it shares with any similar line: line, place and word."""
    size = np.diff(offsets)
    line = np.repeat(np.arange(len(size), dtype=np.uint64) << np.uint64(32), size)
    tokens = np.sort(line | tokens).astype(np.uint32)
    prefix = size - np.ceil(threshold * size - 1e-9).astype(np.int64) + 1
    line = np.repeat(np.arange(len(size)), prefix)
    place = np.arange(len(line)) - np.repeat(np.cumsum(prefix) - prefix, prefix)
    return line, place, tokens[offsets[:-1][line] + place]


def opener(threshold: float, counters, marks):
    """Function that lists the marks of all prefix words of marked lines."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marks.value[batch.column("line_key").to_numpy() & (MARKS - 1)]))
            found = prefixes(*ranked_words(batch, counters.value[0]), threshold)[2]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(found & np.uint32(MARKS - 1)).astype(np.int64))], ["line_key"])

    return words


def poster(threshold: float, counters, buckets: int, block_lines: int, opened=None):
    """Function from word sets to postings: one per line and prefix word (and pair of blocks, for frequent words).

    Those that fall into the same bucket are sent as one row. With ``opened``,
    tables of marked lines and words, only postings under marked words are sent.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, count = counters.value
        for batch in batches:
            tokens, offsets = ranked_words(batch, order)
            if opened is not None and len(tokens):
                meets = np.logical_or.reduceat(opened.value[1][tokens & np.uint32(MARKS - 1)], offsets[:-1])
                batch = batch.filter(pa.array(meets))
                tokens, offsets = ranked_words(batch, order)
            keys, docs, numbers = (batch.column(c).to_numpy() for c in ("line_key", "doc_id", "line"))
            size = np.diff(offsets)
            parity = np.zeros(len(size), np.uint64)
            if len(tokens):
                # Bit b of the parity tells whether an odd number of words fall on b.
                parity = np.bitwise_xor.reduceat(np.uint64(1) << (mix(tokens.astype(np.uint64)) & np.uint64(63)), offsets[:-1])
            line, place, token = prefixes(tokens, offsets, threshold)
            held = count[token >> np.uint32(REST_BITS)]
            # A word that no other line holds leads to no pair.
            kept = held > 1
            if opened is not None:
                kept &= opened.value[1][token & np.uint32(MARKS - 1)]
            line, place, token, held = line[kept], place[kept], token[kept], held[kept]
            blocks = -(-held.astype(np.int64) // block_lines)
            copies = np.maximum(blocks - 1, 1)
            at = np.repeat(np.arange(len(line)), copies)
            other = np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
            own = (mix(keys[line].view(np.uint64)) % blocks.astype(np.uint64)).astype(np.int64)[at]
            other = np.where(other >= own, other + 1, other)
            pair = np.minimum(own, other) * (1 << 20) + np.maximum(own, other)
            group = mix((token[at].astype(np.uint64) << np.uint64(32)) ^ mix(pair.view(np.uint64)))
            bucket = (group % np.uint64(buckets)).astype(np.int64)
            sort = np.argsort(bucket, kind="stable")
            row, at, bucket = line[at][sort], at[sort], bucket[sort]
            packed = np.zeros(len(row), POSTING)
            for field, values in (("word", (group >> np.uint64(32))[sort]), ("doc_id", docs[row]), ("line", numbers[row]),
                                  ("line_key", keys[row]), ("size", size[row]), ("place", place[at]), ("parity", parity[row].view(np.int64)),
                                  ("open", True if opened is None else opened.value[0][keys[row] & (MARKS - 1)])):
                packed[field] = values
            used, first = np.unique(bucket, return_index=True)
            ends = np.append(first, len(row))
            # Byte by byte over all postings of a bucket, the many zeros lie together and compress well.
            raw = [packed[a:b].view(np.uint8).reshape(-1, POSTING.itemsize).T.tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(raw, pa.binary())], ["bucket", "postings"])

    return post


def matcher(threshold: float, most: int | None):
    """Function that pairs each open line with earlier lines of its group that may be similar.

    ``apart`` estimates the number of words they do not share. With ``most``, a
    line stops after so many candidates that are all but sure, and the last of
    them is marked ``more``.
    """
    need, differ = threshold / (1 + threshold), (1 - threshold) / (1 + threshold)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", 1):
            rows = np.concatenate([np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(POSTING.itemsize, -1).T).view(POSTING)[:, 0]
                                   for raw in table.column("postings").to_pylist()])
            rows = rows[np.lexsort((rows["line"], rows["doc_id"], rows["word"]))]
            # Equal lines of several tasks: the earliest stays.
            _, first = np.unique(mix(rows["line_key"].view(np.uint64) + mix(rows["word"].astype(np.uint64))), return_index=True)
            first.sort()
            rows = rows[first]
            word, key, parity = rows["word"].copy(), rows["line_key"].copy(), rows["parity"].copy()
            size, place = rows["size"].astype(np.int64), rows["place"].astype(np.int64)
            # How far each line's group reaches back; those that reach furthest come first, so that the others drop off the end.
            begin = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            depth = np.arange(len(word)) - np.repeat(begin, np.diff(np.append(begin, len(word))))
            later = np.flatnonzero(rows["open"] & (depth > 0))
            later = later[np.argsort(-depth[later], kind="stable")]
            # No similar line, however long, can be further apart than this.
            limit = np.minimum(differ * size * (1 + 1 / threshold) + 1e-9, 64).astype(np.uint8)
            found = np.zeros(len(word), np.int64)
            own, far, reach, stopped, step = parity[later], limit[later], -depth[later], 0, 1
            while n := int(np.searchsorted(reach, -step, side="right")):
                near = np.flatnonzero(np.bitwise_count((own[:n] ^ parity[later[:n] - step]).view(np.uint64)) <= far[:n])
                a = later[near]
                if most is not None:
                    a = a[found[a] < most]
                b = a - step
                both, apart = size[a] + size[b], np.bitwise_count((parity[a] ^ parity[b]).view(np.uint64))
                left = np.minimum(size[a] - place[a], size[b] - place[b])
                hit = ((apart <= differ * both + 1e-9) & (left >= need * both - 1e-9)
                       & (np.minimum(size[a], size[b]) >= threshold * np.maximum(size[a], size[b]) - 1e-9))
                a, b, apart = a[hit], b[hit], apart[hit]
                if len(a):
                    sure = apart <= differ * both[hit] / 2
                    found[a] += sure
                    last = np.zeros(len(a), bool) if most is None else sure & (found[a] == most)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[a]), pa.array(key[b]), pa.array(apart.astype(np.int32)), pa.array(last)],
                        ["line_key", "match_key", "apart", "more"])
                    stopped += int(last.sum())
                    if stopped > n // 8:
                        going = np.flatnonzero(found[later[:n]] < most)
                        later, own, far, reach, stopped = later[going], own[going], far[going], reach[going], 0
                step += 1

    return match


def chooser(marks):
    """Function that keeps the word sets of marked lines, equal ones once."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column("line_key").to_numpy()
            rows = [i for i in np.flatnonzero(marks.value[keys & (MARKS - 1)]).tolist() if keys[i] not in seen]
            seen.update(keys[rows].tolist())
            yield batch.take(pa.array(rows, pa.int64()))

    return choose


def outliner(marks):
    """Function that gives the size and the long parity of marked lines, equal ones once."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chooser(marks)(batches):
            tokens, offsets = hashes(batch.column("words"))
            place = mix(tokens.astype(np.uint64))
            bit, column = np.uint64(1) << (place & np.uint64(63)), place >> np.uint64(6) & np.uint64(len(PARITIES) - 1)
            parities = [np.bitwise_xor.reduceat(np.where(column == i, bit, np.uint64(0)), offsets[:-1]) if len(tokens) else tokens
                        for i in range(len(PARITIES))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("line_key"), pa.array(np.diff(offsets)), *(pa.array(p.astype(np.uint64).view(np.int64)) for p in parities)],
                ["line_key", "size", *PARITIES])

    return outline


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Jaccard similarity of the two word sets of each row."""
    for batch in slices(batches, "words"):
        found = []
        for column in ("words", "match_words"):
            tokens, offsets = hashes(batch.column(column))
            row = np.repeat(np.arange(batch.num_rows, dtype=np.uint64) << np.uint64(32), np.diff(offsets))
            found.append((row | tokens, np.diff(offsets)))
        (a, size), (b, other) = found
        both = np.sort(np.concatenate((a, b)))
        common = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(32)).astype(np.int64), minlength=batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("line_key"), batch.column("match_key"), pa.array(common / np.maximum(size + other - common, 1))],
            ["line_key", "match_key", "similarity"])


def word_order(survey: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Each counter's rank, rare ones first, the counts in that order, and the number of all words."""
    totals = survey.where("counter is not null").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    count = np.zeros(1 << COUNTER_BITS, np.int32)
    count[totals.column("counter").to_numpy()] = np.minimum(totals.column("n").to_numpy(), LONGEST_COUNT)
    places = np.argsort(count, kind="stable")
    order = np.empty(len(count), np.uint32)
    order[places] = np.arange(len(count), dtype=np.uint32)
    return order, count[places], pc.sum(totals.column("n")).as_py() or 0


def marks(keys: DataFrame) -> np.ndarray:
    """A table of fixed size in which every one of ``keys`` is marked."""
    used = keys.select(F.col("line_key").bitwiseAND(MARKS - 1).alias("mark")).distinct().toArrow()
    table = np.zeros(MARKS, bool)
    table[used.column("mark").to_numpy()] = True
    return table


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD, min_words: int = MIN_WORDS,
                   block_lines: int = BLOCK_LINES) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``) that repeat an earlier line.

    Lines are ordered by doc_id (null last) and line number. A line goes if the
    Jaccard similarity of its word set and an earlier line's is at least
    ``threshold``; short lines, and lines of a script without spaces, which count
    as one word a run, so go as copies. Lines with fewer than ``min_words`` (at
    least 1) different words always stay, so null and empty texts lose nothing. Rows that repeat a doc_id share
    line numbers: equal lines at the same place in both are both kept. An empty
    table gives an empty result; further columns are ignored.

    Returns ``doc_id, line`` (from 0), the first place of the earlier line
    (``match_doc_id, match_line``) and the ``similarity``.
    """
    share = docs.sparkSession.sparkContext.broadcast
    survey = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        surveyor(min_words), "doc_id long, line int, line_key long, words binary, counter int, n long"))
    sets = survey.where("words is not null").select("doc_id", "line", "line_key", "words")
    order, count, words = word_order(survey)
    counters = share((order, count))
    buckets = max(32, math.ceil((1 - threshold) * words / BUCKET_POSTINGS))
    del order, count  # the tasks have them now

    def candidates(most: int | None, opened=None) -> DataFrame:
        """Pairs of a line and an earlier one that may be similar."""
        return stored(sets.mapInArrow(poster(threshold, counters, buckets, block_lines, opened), "bucket int, postings binary")
                      .repartition("bucket").sortWithinPartitions("bucket")
                      .mapInArrow(matcher(threshold, most), "line_key long, match_key long, apart int, more boolean")
                      .groupBy("line_key", "match_key").agg(F.min("apart").alias("apart"), F.max("more").alias("more")))

    def close(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` that may be similar by their long parities, which differ in no more bits than the lines do in words."""
        used = share(marks(pairs.select("line_key").union(pairs.select("match_key"))))
        lines = sets.select("line_key", "words").mapInArrow(
            outliner(used), f"line_key long, size long, {', '.join(f'{p} long' for p in PARITIES)}").dropDuplicates(["line_key"])
        other = lines.select(*(F.col(c).alias(f"match_{c.removeprefix('line_')}") for c in lines.columns))
        apart = sum(F.bit_count(F.col(p).bitwiseXOR(F.col(f"match_{p}"))) for p in PARITIES)
        most = (1 - threshold) / (1 + threshold) * (F.col("size") + F.col("match_size")) + 1e-9
        return stored(pairs.select("line_key", "match_key").join(lines, "line_key").join(other, "match_key")
                      .where(apart <= most).select("line_key", "match_key"))

    def verified(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` that are similar."""
        used = share(marks(pairs.select("line_key").union(pairs.select("match_key"))))
        lines = sets.select("line_key", "words").mapInArrow(chooser(used), "line_key long, words binary").dropDuplicates(["line_key"])
        other = lines.select(F.col("line_key").alias("match_key"), F.col("words").alias("match_words"))
        return stored(pairs.select("line_key", "match_key").join(lines, "line_key").join(other, "match_key")
                      .select("line_key", "match_key", "words", "match_words")
                      .mapInArrow(compare, "line_key long, match_key long, similarity double").where(F.col("similarity") >= threshold - 1e-12))

    pairs = candidates(SURE_CANDIDATES)
    likeliest = stored(pairs.groupBy("line_key").agg(F.min(F.struct("apart", "match_key")).alias("best"), F.max("more").alias("more"))
                       .select("line_key", "best.match_key", "more"))
    near = verified(close(likeliest))
    open_lines = stored(likeliest.join(near, "line_key", "left_anti"))
    rest = stored(pairs.join(open_lines.select("line_key", F.col("match_key").alias("tried")), "line_key").where("match_key != tried"))
    if not rest.isEmpty():
        near = near.unionByName(verified(close(rest)))
    unsure = marks(open_lines.where("more").join(near, "line_key", "left_anti"))
    if unsure.any():
        words = marks(sets.select("line_key", "words").mapInArrow(opener(threshold, counters, share(unsure)), "line_key long"))
        near = near.unionByName(verified(close(candidates(None, share((unsure, words))))))
    near = near.groupBy("line_key").agg(F.max(F.struct("similarity", "match_key")).alias("match"))

    lines = survey.where("line_key is not null").select("doc_id", "line", "line_key")
    first = lines.groupBy("line_key").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    near = near.select("line_key", "match.*").join(
        first.select(F.col("line_key").alias("match_key"), F.col("first").alias("match")), "match_key")
    again = F.struct("doc_id", "line") != F.col("first")
    return (lines.join(first.join(near, "line_key", "left"), "line_key")
            .where(F.col("match").isNotNull() | again)
            .withColumn("match", F.coalesce("match", "first")).select(
                F.expr(f"nullif(doc_id, {LAST})").alias("doc_id"), "line",
                F.expr(f"nullif(match.doc_id, {LAST})").alias("match_doc_id"), F.col("match.line").alias("match_line"),
                F.coalesce("similarity", F.lit(1.0)).alias("similarity")))


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the text of every row cut down to the lines that repeat nothing earlier.

    Columns stay as they are. Documents left without a single letter or digit
    by the removal go; those that had none before stay.
    """
    gone = repeated_lines(docs, **options).groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("row"))
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("gone", i)), "\n")
    return (rows.join(gone, rows.id.eqNullSafe(gone.doc_id), "left")
            .withColumn("row", F.when(F.col("gone").isNull(), F.col("row")).otherwise(
                F.col("row").withField("text", kept)))
            .where("gone is null or row.text rlike '[\\\\p{L}\\\\p{N}]'").select("row.*"))

"""Benchmark items that leaked into documents, found despite small edits.

If an item of a benchmark occurs with at most ``e`` edits, then one of any
``e + 1`` pieces of the item occurs unchanged (pigeonhole principle). An
Aho-Corasick automaton finds exact pieces in one pass over a text; around each
hit, Myers' bit-parallel algorithm computes the least edit distance between the
item and any stretch of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import slices

# Edits allowed per character of an item.
ERROR_RATE = 0.05
# Shorter items are phrases that any text may hold, not leaks.
MIN_CHARS = 40
# Characters of benchmark text searched for in one pass over the documents.
PASS_CHARS = 8 << 20


def normalised(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` adjoining pieces of nearly equal length, with their positions."""
    cuts = [len(item) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_end(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any stretch of ``text``, and where the first such stretch ends."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = full, 0, len(pattern)
    best, end = score, 0
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        score += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        if score < best:
            best, end = score, at
    return best, end


def best_match(item: str, text: str) -> tuple[int, int, int]:
    """Least edit distance of ``item`` to any stretch of ``text``, with its start and end."""
    distance, end = best_end(item, text)
    _, length = best_end(item[::-1], text[:end][::-1])
    return distance, end - length, end


def original_place(text: str, start: int, end: int) -> tuple[int, int]:
    """Span in ``text`` of the span ``start:end`` of its normalised form."""
    at, place, inside, span = 0, [], False, text.strip()
    lead = len(text) - len(text.lstrip())
    for i, c in enumerate(span):
        blank = c.isspace()
        if not (blank and inside):
            place += [lead + i] * len(" " if blank else c.lower())
        inside = blank
    return place[start], place[end - 1] + 1


def finder(items: list[tuple[int, str]], error_rate: float):
    """Function from documents to the items they hold."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item) in enumerate(items):
            for at, piece in pieces(item, int(len(item) * error_rate)):
                places.setdefault(piece, []).append((k, at))
        search = ahocorasick.Automaton()
        for piece, found in places.items():
            search.add_word(piece, (len(piece), found))
        search.make_automaton()
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text = normalised(raw)
                best: dict[int, tuple[int, int, int]] = {}
                seen: dict[int, int] = {}
                for stop, (length, found) in search.iter(text):
                    for k, at in found:
                        item_id, item = items[k]
                        errors = int(len(item) * error_rate)
                        start = stop + 1 - length - at
                        # The stretch compared last also covers occurrences that begin this near.
                        if k in best and best[k][0] == 0 or k in seen and abs(seen[k] - start) <= errors:
                            continue
                        seen[k] = start
                        lo = max(0, start - 2 * errors)
                        hit = best_match(item, text[lo:max(0, start + len(item) + 3 * errors)])
                        if hit[0] <= errors and (k not in best or hit[0] < best[k][0]):
                            best[k] = hit[0], lo + hit[1], lo + hit[2]
                rows += [(doc_id, items[k][0], *original_place(raw, start, end), distance)
                         for k, (distance, start, end) in best.items()]
            if rows:
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "start", "end", "distance"])

    return find


def leaked_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
                 min_chars: int = MIN_CHARS, pass_chars: int = PASS_CHARS) -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``. Case
    and white space are ignored. An item counts as found where the edit
    distance is at most ``error_rate`` times its length. Items shorter than
    ``min_chars`` characters (null and empty ones too) are never found. A
    benchmark of any size is read in parts of at most ``pass_chars`` characters;
    each costs one pass over the documents.

    Returns ``doc_id, item_id, start, end, distance``: the best occurrence in
    the original text (characters, end exclusive). Repeated documents or items
    give repeated rows.
    """
    found = None
    schema = "doc_id long, item_id long, start long, end long, distance long"
    for items in _parts(benchmark, min_chars, pass_chars):
        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(finder(items, error_rate), schema)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def _parts(benchmark: DataFrame, min_chars: int, pass_chars: int) -> Iterator[list[tuple[int, str]]]:
    part, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where(
            F.length("text") >= min_chars).toLocalIterator():
        item = normalised(row.text)
        if len(item) < min_chars:
            continue
        if part and size + len(item) > pass_chars:
            yield part
            part, size = [], 0
        part.append((row.item_id, item))
        size += len(item)
    if part:
        yield part


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns stay as they are.

    Documents without a doc_id share their fate: all go if one of them holds an item.
    """
    leaked = leaked_items(docs, benchmark, **options).select(F.col("doc_id").alias("leaked_id")).distinct()
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("row"))
    return rows.join(leaked, F.col("id").eqNullSafe(F.col("leaked_id")), "left_anti").select("row.*")

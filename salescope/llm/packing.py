"""Token sequences of fixed length, cut at sentence and document ends.

Documents are tokenised and laid end to end in their order. Dynamic
programming picks the cuts: each sequence costs its padding, each cut a penalty
that is lowest between documents and highest inside a sentence. The best
previous cut lies within a sliding window of one sequence length, so a monotone
queue finds it in constant time.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import slices

SEQUENCE = 2048
END_OF_TEXT = 1
SENTENCE_CUT = 8
WORD_CUT = 64
# Inside long sentences, cuts are possible at every so many tokens.
WORD_STEP = 64
# Tokens laid out at a time; what the last sequence holds moves on to the next round.
ROUND = 1 << 20
# The byte-level vocabulary's ranks; the ids are those of byte_bpe_50k.json.
RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 400_000


class SpacedWords(dict):
    """The ids of words that follow a space, as bytes, encoded when a word is first asked for."""

    def __init__(self, bpe: tiktoken.Encoding):
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("I", self.bpe.encode_ordinary(" " + word)).tobytes()
        return ids


class Tokenizer:
    """Byte-level BPE that remembers the ids of words it has met."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.known = SpacedWords(self.bpe)
        self.ends = np.zeros(max(table.values()) + 1, bool)
        self.ends[[i for t, i in table.items() if t.rstrip(b"\"')]").endswith((b".", b"!", b"?", b"\n"))]] = True

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``; special tokens in it are ordinary text."""
        # Single spaces always begin a token, so the words between them can be encoded one by one.
        if "  " in text or " \n" in text or "\n " in text or "\t" in text or "\r" in text or not text.isprintable() and any(
                c.isspace() and c not in " \n" for c in set(text)):
            return np.array(self.bpe.encode_ordinary(text), np.uint32)
        first, *rest = text.split(" ")
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        begin = array("I", self.bpe.encode_ordinary(first)).tobytes()
        return np.frombuffer(begin + b"".join(map(self.known.__getitem__, rest)), np.uint32)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indexes into ``places`` of the cheapest cuts, from the first place to the last.

    ``places`` ascend in steps of at most ``length``; a sequence between two
    cuts costs the tokens it lacks plus the penalty of the later cut.
    """
    place, penalty = places.tolist(), penalties.tolist()
    cost, back = [0] * len(place), [0] * len(place)
    queue = deque([(place[0], 0)])  # (cost + place, index), ascending in both
    for i in range(1, len(place)):
        here = place[i]
        while place[queue[0][1]] < here - length:
            queue.popleft()
        value, back[i] = queue[0]
        cost[i] = value + length - here + penalty[i]
        value = cost[i] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    cuts = [len(place) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def cut_places(ids: np.ndarray, ends: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the tokens may be cut, and the penalty of each place."""
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[WORD_STEP::WORD_STEP] = WORD_CUT
    after = np.flatnonzero(ends[ids]) + 1
    penalty[after] = SENTENCE_CUT
    penalty[documents] = 0
    penalty[[0, -1]] = 0
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def packer(ranks, length: int):
    """Function from documents to the pieces of the sequences that hold them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, start, doc_tokens, ids
        waiting = 0

        def lay_out(last: bool) -> pa.RecordBatch:
            nonlocal sequence, held, waiting
            ids = np.concatenate([h[3] for h in held])
            stops = np.cumsum([len(h[3]) for h in held])
            places, penalties = cut_places(ids, tokenizer.ends, stops)
            cuts = places[choose_cuts(places, penalties, length)]
            if not last:
                cuts = cuts[:-1]  # the last sequence may still be filled
            edges = np.union1d(cuts, stops[stops < cuts[-1]])
            owner = np.searchsorted(stops, edges[:-1], side="right")
            into = edges[:-1] - (stops[owner] - np.array([len(h[3]) for h in held])[owner])
            number = np.searchsorted(cuts, edges[:-1], side="right") - 1
            sizes = np.diff(edges)
            raw = ids.tobytes()
            out = pa.RecordBatch.from_arrays([
                pa.array([held[o][0] for o in owner], pa.int64()),
                pa.array([held[o][1] for o in owner] + into, pa.int64()), pa.array(sizes, pa.int64()),
                pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(edges[:-1], edges[1:])], pa.int64()),
                pa.array([held[o][2] for o in owner], pa.int64()), pa.array(number + sequence, pa.int64()),
                pa.array(edges[:-1] - cuts[number], pa.int64()),
            ], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts) - 1
            rest = []
            for (doc_id, start, total, own), stop in zip(held, stops):
                if stop > cuts[-1]:
                    skip = max(0, int(cuts[-1]) - (int(stop) - len(own)))
                    rest.append((doc_id, start + skip, total, own[skip:]))
            held, waiting = rest, int(stops[-1] - cuts[-1])
            return out

        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(tokenizer.encode(text or ""), np.uint32(END_OF_TEXT))
                held.append((doc_id, 0, len(ids), ids))
                waiting += len(ids)
                if waiting >= ROUND:
                    yield lay_out(False)
        if held:
            yield lay_out(True)

    return pack


def pack_sequences(docs: DataFrame, tokenizer_dir: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Pack the tokens of all ``docs`` (``doc_id``, ``text``) into sequences of at most ``length``.

    Each document ends with the token 1; a null text counts as empty and has
    only that. Documents follow each other in the order of the table. Every
    token lies in exactly one piece; repeated rows are packed each for itself.
    An empty table gives an empty result; further columns are ignored.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. ``tokenizer_dir`` holds the vocabulary (default: the environment
    variable TOKENIZER_DIR) and is read on Spark's driver only.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        packer(ranks, length), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long")

"""Token ids of documents in ORC files, for training jobs that read them in stripes.

Documents are sorted by doc_id over all files. A row holds one document's ids,
which ORC stores as run-length encoded integers, and its place in the file.
Row indexes and Bloom filters on doc_id let a reader skip files, stripes and
row groups that cannot hold the documents it asks for.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from salescope.llm.shared import slices

VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = 2
STRIPE_BYTES = 64 << 20
# Rows between two entries of the row index and of the Bloom filters.
INDEX_ROWS = 1000
KNOWN_WORDS = 500_000
WORDS_AT_ONCE = 20_000
LINE_WORDS = 200
SCHEMA = "file int, doc_id long, place long, n_tokens int, ids array<int>"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has met.

    The vocabulary knows no upper case and its tokens never reach over white
    space, so the ids of a text are those of its words. Special tokens in a
    text are ordinary text. Row 0 of the known words is the end of a text.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        # Words of letters alone are never split, so they need no search for parts and can be encoded by the line.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        ids = self.letters.get_vocab()
        self.ends_word = np.zeros(max(ids.values()) + 1, bool)
        self.ends_word[[i for token, i in ids.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known = {None: 0}
        self.ids = pa.array([[END_OF_TEXT]], pa.list_(pa.int32()))

    def learn(self, words: list[str]) -> None:
        """Encode new words."""
        plain, other = [], []
        for word in words:
            (plain if word.isalpha() and (word.isascii() or normalize("NFC", word).lower().isalpha()) else other).append(word)
        lines = [" ".join(plain[at:at + LINE_WORDS]) for at in range(0, len(plain), LINE_WORDS)]
        ids = [np.array(e.ids, np.int32) for e in self.letters.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate([*ids, np.zeros(0, np.int32)])
        ends = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        self.known.update(zip(plain + other, range(len(self.known), len(self.known) + len(words))))
        self.ids = pa.concat_arrays([self.ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                                     pa.array(found, self.ids.type)])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, with the end id."""
        text = pc.replace_substring(pc.ascii_lower(pc.fill_null(texts, "")), "\n", " ")
        # A full stop or comma behind a word is a token of its own.
        text = pc.replace_substring_regex(text, r"([\pL\pN])([.,]) ", r"\1 \2 ")
        split = pc.split_pattern(text, " ")
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        new = [w for w in different if w not in self.known]
        for at in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[at:at + WORDS_AT_ONCE])
        row = np.array([self.known[w] for w in different], np.int32)[words.indices.to_numpy()]
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        found = self.ids.take(pa.array(np.insert(row, ends, 0)))
        offsets = found.offsets.to_numpy()[np.append(0, ends + np.arange(1, len(ends) + 1))]
        return pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), found.flatten())


def encoder(shared):
    """Function from documents, in their final order, to the rows of a file.

    The broadcast dictionary ``shared`` stays in a Python worker over all its
    tasks, which so go on with the words that earlier ones met.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads would also keep more memory
        held = shared.value
        if "encoder" not in held:
            held["encoder"] = WordEncoder(held["vocabulary"])
        words = held["encoder"]
        file, place = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids = words.encode(batch.column("text"))
            sizes = pc.list_value_length(ids)
            ends = place + np.cumsum(sizes.to_numpy(), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), file, np.int32)), batch.column("doc_id"), pa.array(ends - sizes.to_numpy()), sizes, ids],
                ["file", "doc_id", "place", "n_tokens", "ids"])
            place = int(ends[-1])

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer_dir: str | None = None) -> None:
    """Encode all ``docs`` (``doc_id``, ``text``) and write their ids to new ORC files in ``path``.

    Texts are encoded whole and end with the id 2; a null text counts as empty.
    Documents ascend by doc_id, null first; rows that repeat one are all kept,
    ordered by text. An empty table gives files without rows; further columns
    are ignored. ``tokenizer_dir`` holds the vocabulary (default: the
    environment variable TOKENIZER_DIR) and is read on Spark's driver only.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": file.read()})
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encoder(shared), SCHEMA).write
     .option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", INDEX_ROWS)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01)
     .orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    Filters on doc_id reach the files, which skip what cannot match.
    """
    rows = spark.read.schema(SCHEMA).orc(path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("base") + F.col("place")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids")


def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        ends, raw = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
        sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with the CRC-32 of each document's ids, as little-endian unsigned 32-bit numbers, for them."""
    return tokens.mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")

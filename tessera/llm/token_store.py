"""Token ids of documents in ORC files, in ascending document order.

Documents are range-partitioned on their id, encoded where they land and written as ORC: one row per
document with its id list. ORC stores the ids of a stripe with run-length integer encoding, keeps a
row index per 10,000 rows and a Bloom filter on ``doc_id``, so a reader takes stripes in parallel and
a search for single documents skips the stripes (and row groups) that cannot hold them.

Files carry ``shard`` (the partition that wrote the row) and ``shard_start`` (ids before the document
in that shard). Shards follow document order, so the global start of a document is the number of ids
in earlier shards plus ``shard_start``; nothing has to be numbered again after a lost task.

Null texts count as empty and hold the end id alone. Repeated document ids stay as separate rows next
to each other; a null document id sorts first. An empty table gives an empty store.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import in_slices
from tessera.session import run_folder
from tessera.sources.tables import read_table

END_ID = 2
STRIPE_BYTES = 64 << 20
# Words that a worker process remembers in each of two generations (about 200 bytes each).
_REMEMBERED = 400_000
# How byte-level vocabularies write a space and a line break.
_SPACE, _BREAK = "\u0120", "\u010A"


class Encoder:
    """Encodes texts as little-endian 32-bit ids, remembering the ids of words seen before.

    The tokenizer never joins characters across the end of a word and a single space or line break
    after it, so a text is the sequence of its words, each with the space or break before it. New
    words are encoded together, as one text, and told apart by the space or break that starts each.
    A word is None if it is empty or has white space at its ends; texts with such words are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[number for token, number in vocabulary.items() if token[:1] in (_SPACE, _BREAK)]] = True
        self.known, self.older = {}, {}

    def _ids(self, text: str) -> bytes:
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        ids = self._ids("".join([word if word[:1] == "\n" else " " + word for word in words]))
        starts = (4 * np.flatnonzero(self.opens_word[np.frombuffer(ids, "<u4")])).tolist()
        for word, start, end in zip(words, starts, [*starts[1:], len(ids)], strict=True):
            self.known[word] = ids[start:end]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " \n").split(" ") for text in texts]
        if len(self.known) > _REMEMBERED:
            self.known, self.older = {}, self.known  # words not met again go with the next change
        new = {word for words in split for word in words[1:]}.difference(self.known)
        met = {word for word in new if word in self.older}  # intersection() would go through all of ``older``
        self.known.update((word, self.older[word]) for word in met)
        apart = {word for word in new - met if (solid := word.removeprefix("\n")) and solid == solid.strip()}
        self.known.update(dict.fromkeys(new - met - apart))
        if apart:
            self._learn(list(apart))
        return [self._encode(text, *words) for text, words in zip(texts, split)]

    def _encode(self, text: str, first: str, *words: str) -> bytes:
        if first == first.rstrip():
            try:
                return self._ids(first) + b"".join(map(self.known.__getitem__, words))
            except TypeError:  # a word is None
                pass
        return self._ids(text)


@lru_cache(1)
def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(tokenizer_json)


def _encoding(tokenizer_json: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        shard, start = TaskContext.get().partitionId(), 0
        for batch in in_slices(batches):
            ids = [text_ids + end for text_ids in encoder.encode([text or "" for text in batch.column("text").to_pylist()])]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.cumsum(counts)
            lists = pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32),
                                             np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), shard, np.int32)),
                 pa.array(start + ends - counts), pa.array(counts), lists],
                ["doc_id", "shard", "shard_start", "n_tokens", "ids"])
            start += int(ends[-1])
    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                 stripe_bytes: int = STRIPE_BYTES) -> None:
    """Encode ``docs`` (doc_id, text; other columns are left out) into ORC files below ``path``."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    rows = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (rows.mapInArrow(_encoding(tokenizer_json, end_id),
                     "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids array<int>")
     .write.option("compression", "zstd").option("orc.stripe.size", stripe_bytes)
     .option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id")
     .option("orc.bloom.filter.fpp", "0.01").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids of all documents before each. Filters on
    ``doc_id`` reach the ORC reader."""
    stored = spark.read.orc(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written shard, so small whatever the corpus holds.
    shards = (stored.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
              .select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_offset")))
    return (stored.join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("shard_offset") + F.col("shard_start")).alias("start"), "n_tokens", "ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digest(stored: DataFrame) -> DataFrame:
    """Per stored document its place, length and the checksum of its ids, to compare two stores."""
    return (stored.select("doc_id", "start", "n_tokens", "ids")
            .mapInArrow(_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def store_and_digest(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` to a new store in the shared work folder, read it back and return its digest."""
    spark = docs.sparkSession
    path = run_folder(spark, "token_store")
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_digest(read_tokens(spark, path))


def run_token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_and_digest(read_table(spark, tables_dir, "documents"))

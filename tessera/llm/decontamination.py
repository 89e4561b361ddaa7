"""Find benchmark passages in documents, also when they were reworded.

1. Documents are read as passages of 32 words, every 16 words. Words that the benchmark uses are weighed by
   TF-IDF, with document frequencies counted over the whole corpus. Words in runs that the benchmark has too
   are left out of all statistics, so copies of an item, however many, do not make its words look common.
2. A randomised singular value decomposition of all passages gives a latent space: every task adds up
   its part of the product of the term matrix with itself and a random matrix, and the small sums are
   decomposed on the driver. Weights are applied to the sums, so one pass over the texts gives them and
   the document frequencies. The space is fitted once, for all items.
3. Every passage is compared with every passage of every benchmark item by the cosine in that space. The items
   are the stated set of queries, whose hashed words the driver holds (8 bytes a word); they are searched for in
   blocks of ``ITEM_BLOCK``, which changes no match. A passage that holds the rarest three words in a row of an
   item is a candidate at any cosine, so no verbatim copy is missed.
4. A candidate counts if the surrounding words hold enough of the item's answer terms and share a
   longest common subsequence of words with the item of at least ``least_common`` of its length.

An item without an ``answer`` column is answered by its rarest words. Null and blank texts match nothing, nor
do null or blank items. Repeated rows of a document give one match. Empty tables give no matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import hash_words, in_slices, texts_of, words_of
from tessera.sources.tables import read_table

TERM_BITS = 15
RANK = 128
BLOCK_WORDS = 16
RUN_WORDS = 3
ITEM_BLOCK = 5000
LEAST_COSINE = 0.4
_ANSWER_TERMS = 6
#: Sums that one task adds up; the driver gets the last one only.
_FAN_IN = 32
_RUN_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts in turn, and the number of words of each text."""
    texts = texts_of(column)
    words = words_of(texts)
    return hash_words(texts, words), words.per_text


def terms_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _summed(docs: DataFrame, shape: tuple[int, ...], add: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """The sum of one array per task, to which ``add`` adds batches of texts."""
    def total(arrays: Iterator[np.ndarray]) -> pa.RecordBatch:
        out = np.zeros(shape, np.float32)
        for array in arrays:
            out += array
        return pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["part"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(shape, np.float64)
        for batch in in_slices(batches):
            add(batch, out)
        yield total(iter([out]))

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield total(np.frombuffer(part, np.float32).reshape(shape) for batch in batches
                    for part in batch.column("part").to_pylist())

    parts = docs.mapInArrow(first, "part binary")
    tasks = docs.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // _FAN_IN)
        parts = parts.repartition(tasks).mapInArrow(further, "part binary")
    out = np.zeros(shape, np.float64)
    for row in parts.toLocalIterator():
        out += np.frombuffer(row["part"], np.float32).reshape(shape)
    return out


def block_sums(vectors: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the words' vectors in every block of 16 words, and the number of blocks of each text."""
    blocks = -(-counts // BLOCK_WORDS)
    of_text = np.repeat(np.arange(len(counts)), blocks)
    inside = (np.arange(len(of_text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK_WORDS
    start, end = (np.cumsum(counts) - counts)[of_text] + inside, np.cumsum(counts)[of_text]
    out = np.zeros((len(of_text), vectors.shape[1]), np.float32)
    nothing = np.append(terms, len(vectors) - 1)  # the last vector stands for no word
    for at in range(0, len(out), 1024):
        rows = slice(at, at + 1024)
        for j in range(BLOCK_WORDS):
            word = np.where(start[rows] + j < end[rows], start[rows] + j, len(terms))
            out[rows] += vectors[nothing[word]]
    return out, blocks


def passages_of(item: np.ndarray) -> list[np.ndarray]:
    """The item in pieces of two blocks, one from every block on."""
    return [item[at:at + 2 * BLOCK_WORDS] for at in range(0, max(len(item) - BLOCK_WORDS, 1), BLOCK_WORDS)]


def runs_of(item: np.ndarray) -> np.ndarray:
    """A row for every three words in a row; a shorter item is one run."""
    return np.lib.stride_tricks.sliding_window_view(item, min(RUN_WORDS, len(item)))


class RunIndex:
    """Finds the runs of words of some items in texts."""

    def __init__(self, runs: list[np.ndarray]):
        self.by_size = []
        for size in sorted({rows.shape[1] for rows in runs}):
            chosen = [(item, rows) for item, rows in enumerate(runs) if rows.shape[1] == size]
            keys = (np.concatenate([rows for _, rows in chosen]) * _RUN_FACTORS[:size]).sum(axis=1, dtype=np.uint64)
            items = np.repeat([item for item, _ in chosen], [len(rows) for _, rows in chosen])
            order = np.argsort(keys, kind="stable")
            possible = np.zeros(1 << 20, bool)
            possible[keys >> np.uint64(44)] = True
            self.by_size.append((size, keys[order], items[order], possible))

    def find(self, hashes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every length of runs: the length, the first word of each run found and its item."""
        ends = np.cumsum(counts)
        for size, keys, items, possible in self.by_size:
            if len(hashes) < size:
                continue
            rolled = hashes[:len(hashes) - size + 1] * _RUN_FACTORS[0]
            for j in range(1, size):
                rolled += hashes[j:len(hashes) - size + 1 + j] * _RUN_FACTORS[j]
            at = np.flatnonzero(possible[rolled >> np.uint64(44)])
            at = at[at + size <= ends[np.searchsorted(ends, at, "right")]]
            low, high = np.searchsorted(keys, rolled[at]), np.searchsorted(keys, rolled[at], "right")
            times = high - low
            yield size, np.repeat(at, times), items[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]

    def outside(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Which words lie in none of the runs."""
        out = np.ones(len(hashes), bool)
        for size, at, _ in self.find(hashes, counts):
            for j in range(size):
                out[at + j] = False
        return out


@dataclass
class LatentSpace:
    """``basis`` maps weighed terms to latent coordinates; terms outside the benchmark have none."""
    basis: np.ndarray
    rarity: np.ndarray


def distinct(keys: np.ndarray) -> np.ndarray:
    """The sorted distinct values of ``keys``."""
    keys = np.sort(keys)
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys


def add_by_term(out: np.ndarray, rows: np.ndarray, sums: np.ndarray, block: np.ndarray) -> None:
    """Add ``sums[block[i]]`` to ``out[rows[i]]`` for every i."""
    if not len(rows):
        return
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    rows, block = rows[order], block[order]
    begins = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    # A column at a time: each is small enough for the processor's cache.
    added = np.stack([np.add.reduceat(column[block], begins) for column in np.ascontiguousarray(sums.T)])
    out[rows[begins]] += added.T


def fit_latent_space(docs: DataFrame, items: list[np.ndarray], rank: int = RANK, seed: int = 7) -> LatentSpace:
    """Decompose the passages of all ``docs`` over the words of ``items``."""
    size = 1 << TERM_BITS
    shared = RunIndex([np.unique(runs_of(item), axis=0) for item in items])
    used = np.unique(terms_of(np.concatenate(items)))
    place = np.full(size + 1, len(used))
    place[used] = np.arange(len(used))
    # Random vectors divided by the terms' weights: the weights then cancel inside the product.
    projected = np.zeros((size + 1, rank), np.float32)
    projected[used] = np.random.default_rng(seed).normal(size=(len(used), rank))

    def add(batch: pa.RecordBatch, out: np.ndarray) -> None:
        hashes, counts = word_hashes(batch.column("text"))
        terms = np.where(shared.outside(hashes, counts), terms_of(hashes), size)
        held = np.flatnonzero(place[terms] < len(used))
        rows = place[terms[held]]
        ends = np.cumsum(counts)
        of_text = np.repeat(np.arange(len(counts)), counts)
        documents = out[len(used) * rank:]
        documents[:-1] += np.bincount(distinct(of_text[held] * len(used) + rows) % len(used), minlength=len(used))
        documents[-1] += len(counts)
        sums, blocks = block_sums(projected, terms, counts)
        block = (held - (ends - counts)[of_text[held]]) // BLOCK_WORDS + (np.cumsum(blocks) - blocks)[of_text[held]]
        add_by_term(out[:len(used) * rank].reshape(len(used), rank), rows, sums, block)

    total = _summed(docs, (len(used) * (rank + 1) + 1,), add)
    product, documents = total[:len(used) * rank].reshape(len(used), rank), total[len(used) * rank:]
    rarity = np.zeros(size, np.float32)
    # Above 0 also for words of every document, or items made of them could not be found.
    rarity[used] = np.log(1 + (documents[-1] + 1) / (documents[:-1] + 1))
    weight = rarity[used]
    for passage in (one for item in items for one in passages_of(item)):  # they belong to the collection, once
        terms = terms_of(passage)
        np.add.at(product, place[terms], projected[terms].sum(axis=0))
    random = projected[used] / weight[:, None]
    product = product * weight[:, None]
    values, vectors = np.linalg.eigh(random.T @ product)
    sound = values > 1e-6 * max(values.max(), 1e-12)
    left, singular, _ = np.linalg.svd(product @ (vectors[:, sound] / np.sqrt(values[sound])), full_matrices=False)
    basis = np.zeros((size + 1, left.shape[1]), np.float32)
    # Scaled so that no direction outweighs the others only because common words lie along it.
    basis[used] = left / np.sqrt(singular + 1e-9) * weight[:, None]
    return LatentSpace(basis, rarity)


def common_subsequence(one: list[int], other: list[int]) -> int:
    """Length of the longest common subsequence, a row of the table at a time as bits of one number."""
    places: dict[int, int] = {}
    for i, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(one)) - 1
    for word in other:
        both = row & places.get(word, 0)
        if both:
            row = ((row + both) | (row - both)) & full
    return len(one) - row.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-9)


class AnswerCheck:
    """Which texts hold at least half of the answer terms of which items."""

    def __init__(self, answers: list[set[int]]):
        pairs = sorted((word, item) for item, words in enumerate(answers) for word in words)
        self.words = np.array([word for word, _ in pairs], np.uint64)
        self.items = np.array([item for _, item in pairs], np.int64)
        self.needed = np.array([(len(words) + 1) // 2 for words in answers])
        self.possible = np.zeros(1 << 20, bool)
        self.possible[self.words >> np.uint64(44)] = True

    def passed(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A row per text, a column per item."""
        held = np.flatnonzero(self.possible[hashes >> np.uint64(44)])
        # Each word of a text once: repeats of it hold the same answers.
        of_text = np.searchsorted(np.cumsum(counts), held, "right")
        low, high = np.searchsorted(self.words, hashes[held]), np.searchsorted(self.words, hashes[held], "right")
        once = distinct((of_text * (len(self.words) + 1) + low)[high > low])
        of_text, low = once // (len(self.words) + 1), once % (len(self.words) + 1)
        times = np.searchsorted(self.words, self.words[low], "right") - low
        answer = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        out = np.zeros((len(counts), len(self.needed)), np.int32)
        np.add.at(out, (np.repeat(of_text, times), self.items[answer]), 1)
        return out >= self.needed


def _searching(space: LatentSpace, ids: list, items: list[np.ndarray], answers: list[set[int]], least_cosine: float,
               least_common: float):
    queries = [passages_of(item) for item in items]
    of_target = np.repeat(np.arange(len(items)), [len(one) for one in queries])
    first_target = np.searchsorted(of_target, np.arange(len(items) + 1)).tolist()
    targets = _unit(np.stack([space.basis[terms_of(passage)].sum(axis=0) for one in queries for passage in one])).T
    rarest = RunIndex([runs_of(item)[[np.argmax(space.rarity[terms_of(runs_of(item))].sum(axis=1))]] for item in items])
    words = [item.tolist() for item in items]
    check = AnswerCheck(answers)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            hashes, counts = word_hashes(batch.column("text"))
            sums, blocks = block_sums(space.basis, terms_of(hashes), counts)
            first = np.cumsum(blocks) - blocks
            of_text = np.repeat(np.arange(len(blocks)), blocks)
            passages = sums.copy()
            passages[:-1][of_text[1:] == of_text[:-1]] += sums[1:][of_text[1:] == of_text[:-1]]
            passages = _unit(passages)
            begins = np.cumsum(counts) - counts
            answered = check.passed(hashes, counts)
            found: dict[tuple[int, int], tuple] = {}
            held = [np.zeros(0, np.int64)]
            for _, word, item in rarest.find(hashes, counts):
                text = np.searchsorted(np.cumsum(counts), word, "right")
                held.append((first[text] + (word - begins[text]) // BLOCK_WORDS) * len(items) + item)
            held = np.unique(np.concatenate(held))
            for at in range(0, len(passages), 4096):
                cosines = passages[at:at + 4096] @ targets
                passage, target = np.nonzero(cosines >= least_cosine)
                verbatim = held[slice(*np.searchsorted(held, [at * len(items), (at + 4096) * len(items)]))] - at * len(items)
                likely = np.union1d(passage * len(items) + of_target[target], verbatim)
                likely = likely[answered[of_text[at + likely // len(items)], likely % len(items)]]
                for passage, item in zip((likely // len(items)).tolist(), (likely % len(items)).tolist()):
                    text = int(of_text[at + passage])
                    if found.get((text, item), (0,))[0] == 1:
                        continue
                    place = (at + passage - int(first[text])) * BLOCK_WORDS
                    known, room = words[item], len(words[item])
                    start = max(0, place - room)
                    near = hashes[begins[text] + start:begins[text] + min(int(counts[text]), place + 2 * BLOCK_WORDS + room)]
                    near = near.tolist()
                    if 2 * len(answers[item].intersection(near)) < len(answers[item]):
                        continue
                    common = common_subsequence(known, near) / room
                    if common >= least_common and common > found.get((text, item), (0,))[0]:
                        cosine = cosines[passage, first_target[item]:first_target[item + 1]].max()
                        found[text, item] = (common, float(cosine), start)
            doc_ids = batch.column("doc_id").to_pylist()
            rows = [(doc_ids[text], ids[item], *match) for (text, item), match in found.items()]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "item_id", "common", "cosine", "near_word"), row)) for row in rows],
                pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("common", pa.float64()),
                           ("cosine", pa.float64()), ("near_word", pa.int64())]))
    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_common: float = 0.6,
               least_cosine: float = LEAST_COSINE, item_block: int = ITEM_BLOCK) -> DataFrame:
    """One row per document and benchmark item (item_id, text and, if there, answer) that it holds:
    doc_id, item_id, the share of the item's words found in order, the best cosine and the word near
    which the passage lies. Further columns of either table are ignored."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    ids, items, given = [], [], []
    for row in (benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL")
                .select(F.col("item_id").cast("bigint").alias("item_id"), "text", answer.alias("answer")).toLocalIterator()):
        words = word_hashes(pa.array([row["text"]], pa.string()))[0]
        if len(words):
            ids.append(row["item_id"])
            items.append(words)
            given.append(word_hashes(pa.array([row["answer"]], pa.string()))[0])
    out = docs.sparkSession.createDataFrame(
        [], "doc_id bigint, item_id bigint, common double, cosine double, near_word bigint")
    space = fit_latent_space(docs, items) if items else None
    answers = [set((own if len(own) else item[np.argsort(-space.rarity[terms_of(item)], kind="stable")][:_ANSWER_TERMS])
                   .tolist()) for item, own in zip(items, given)]
    for at in range(0, len(items), item_block):
        block = slice(at, at + item_block)
        search = _searching(space, ids[block], items[block], answers[block], least_cosine, least_common)
        out = out.union(docs.mapInArrow(search, out.schema))
    return (out.groupBy("doc_id", "item_id").agg(F.max(F.struct("common", "cosine", "near_word")).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

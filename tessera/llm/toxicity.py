"""Toxicity by a subsequence string kernel with Nyström landmarks and a linear support vector machine.

Two strings are alike under the kernel when they share many subsequences of three letters; a shared
subsequence counts less the wider its gaps are. An insult keeps most of its subsequences when characters
are put between its letters, so ``id-iot``, ``idxiot`` and ``i d i o t`` stay close to ``idiot``.

Every text is read in windows of 32 words, one every 16 words. The kernel compares the words of a window with a
fixed set of landmark strings, word beginnings that mark labelled toxic texts, and the Nyström map turns
those similarities into coordinates. A linear support vector machine judges every window, and a text is as
toxic as its worst one, so a single insult counts the same in a note and in a book. A logistic
curve turns the margin into a score.

Labels are given for whole texts. The machine learns from one window of each, the one that it finds worst, and
chooses anew after each round of training. Landmarks and machine are learnt from a bounded number of labelled
rows per label (``rows_per_label``); scoring reads whole texts and nothing but texts.

Null and empty texts have no similarity to any landmark and get the score of such texts. Repeated rows get equal
scores. Without both labels every score is 0. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.training import Adam, fold, labelled_texts, sigmoid
from tessera.llm.words import Texts, Words, hash_words, in_slices, texts_of, words_of
from tessera.sources.tables import read_table

ROWS_PER_LABEL = 1500
LANDMARKS = 48
#: Longest text used for training, in characters; longer ones are only scored.
TRAINED_CHARS = 30_000
#: Windows are two blocks long and start at every block.
BLOCK_WORDS = 16
_ROUNDS = 5
_DECAY = 0.7
_SPAN = 5
_START = 31
#: Letters as 1-30 (those beyond a-z share four codes); everything else is 0 and left out.
_LETTER = np.zeros(256, np.uint16)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[0x80:0xC0] = 27 + np.arange(64) % 4


def spelled_words(texts: Texts) -> tuple[Words, np.ndarray]:
    """The words of some texts and the text of each. Letters written one by one count as one word."""
    words = words_of(texts)
    of_text = np.repeat(np.arange(len(texts)), words.per_text)
    single = words.end - words.start == 1
    follows = np.zeros(len(single), bool)
    follows[1:] = single[1:] & single[:-1] & (of_text[1:] == of_text[:-1])
    first = np.flatnonzero(~follows)
    last = np.append(first[1:], len(single))[:len(first)] - 1
    return Words(words.start[first], words.end[last], np.bincount(of_text[first], minlength=len(texts))), of_text[first]


def density(amount: np.ndarray | float, words: np.ndarray | float) -> np.ndarray | float:
    """The similarity of some words from the sum over them: in proportion to the mean, flattened for high values;
    a few words more or less in a very short text make little difference."""
    return np.log1p(50 * amount / (words + 20))


def subsequences(texts: Texts, start: np.ndarray, end: np.ndarray,
                 known: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """The three-letter subsequences, at most ``_SPAN`` letters wide, of the strings between ``start`` and
    ``end``: string, code of the letters and weight, for each pair of gaps in turn. A start mark counts
    as the first letter of every string. Given ``known``, only codes that it marks."""
    size = end - start + 1
    string = np.repeat(np.arange(len(start)), size)
    mark = np.cumsum(size) - size
    at = np.arange(len(string)) - np.repeat(mark, size) + np.repeat(start, size) - 1
    codes = _LETTER[texts.data[at]] if len(at) else np.zeros(0, np.uint16)
    codes[mark] = _START
    string, codes = string[codes > 0], codes[codes > 0].astype(np.int32)
    for last in range(2, _SPAN):
        inside = np.flatnonzero(string[last:] == string[:-last])
        ends = codes[inside] * 1024 + codes[inside + last]
        for middle in range(1, last):
            code, of_string = ends + codes[inside + middle] * 32, inside
            if known is not None:
                hit = np.flatnonzero(known[code])
                code, of_string = code[hit], inside[hit]
            yield string[of_string], code, _DECAY ** (last + 1)


class LandmarkKernel:
    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        strings = texts_of(pa.array(landmarks, pa.string()))
        self.table = np.zeros((32 ** 3, len(landmarks)), np.float32)
        for string, code, weight in subsequences(strings, strings.offsets[:-1], strings.offsets[1:]):
            np.add.at(self.table, (code, string), weight)
        self.known = self.table.any(axis=1)
        self.table /= np.maximum((self.table ** 2).sum(axis=0), 1e-9)
        values, vectors = np.linalg.eigh(self.of_texts(strings))
        self.whiten = (vectors / np.sqrt(np.maximum(values, 0.05))).astype(np.float32)

    def of_windows(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Similarity of every window to every landmark, and the first window of each text. A text without
        words has one window."""
        words, _ = spelled_words(texts)
        blocks = np.maximum(-(-words.per_text // BLOCK_WORDS), 1)
        of_text = np.repeat(np.arange(len(texts)), blocks)
        inside = np.arange(len(of_text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        size = np.minimum(words.per_text[of_text] - inside * BLOCK_WORDS, BLOCK_WORDS)
        sums = np.zeros((len(of_text), len(self.landmarks)), np.float32)
        filled = np.flatnonzero(size)
        if len(filled):
            sums[filled] = np.add.reduceat(self._of_words(texts, words), (np.cumsum(size) - size)[filled])
        followed = np.flatnonzero(of_text[1:] == of_text[:-1])
        sums[followed] += sums[followed + 1]
        size[followed] += size[followed + 1]
        whole = (inside == 0) | (inside < blocks[of_text] - 1)
        windows = np.maximum(blocks - 1, 1)
        return density(sums[whole], size[whole, None]), np.cumsum(windows) - windows

    def _of_words(self, texts: Texts, words: Words) -> np.ndarray:
        _, one, row = np.unique(hash_words(texts, words), return_index=True, return_inverse=True)
        alike = np.zeros((len(one), len(self.landmarks)), np.float32)
        for string, code, weight in subsequences(texts, words.start[one], words.end[one], self.known):
            if len(string):
                begins = np.flatnonzero(np.concatenate(([True], string[1:] != string[:-1])))
                alike[string[begins]] += weight * np.add.reduceat(self.table[code], begins)
        return (np.minimum(alike, 1) ** 4)[row]

    def of_texts(self, texts: Texts) -> np.ndarray:
        """The highest similarity that any window of a text has to each landmark."""
        similar, first = self.of_windows(texts)
        return np.maximum.reduceat(similar, first) if len(first) else similar


def choose_landmarks(texts: list[str], labels: np.ndarray, most: int = LANDMARKS, least: float = 3.5) -> list[str]:
    """The word beginnings that are denser in toxic texts than in others, strongest first: by the difference
    of the means in standard errors, ``least`` or more."""
    sums, squares = [Counter(), Counter()], [Counter(), Counter()]
    for text, label in zip(texts, labels.astype(int)):
        words = text.lower().split()
        begins = Counter()
        for word, count in Counter(re.sub(r"[\W\d_]", "", word) for word in words).items():
            for size in range(3, min(len(word), 10) + 1):
                begins[word[:size]] += count
        for begin, count in begins.items():
            amount = float(density(count, len(words)))
            sums[label][begin] += amount
            squares[label][begin] += amount * amount
    n = [max(1, int((labels == label).sum())) for label in (0, 1)]

    def strength(begin: str) -> float:
        means = [sums[label][begin] / n[label] for label in (0, 1)]
        errors = sum((squares[label][begin] / n[label] - means[label] ** 2 + 1e-3) / n[label] for label in (0, 1))
        return round((means[1] - means[0]) / errors ** 0.5, 3)

    chosen: list[str] = []
    strong = [(-strength(begin), -len(begin), begin) for begin in sums[1]]
    for _, _, begin in sorted(x for x in strong if x[0] <= -least):
        if len(chosen) < most and not any(begin.startswith(other) or other.startswith(begin) for other in chosen):
            chosen.append(begin)
    return chosen or [max(sums[1], key=strength, default="")]


def worst_windows(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The window with the highest value of each text."""
    of_text = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(values))))
    return np.lexsort((-values, of_text))[first]


class ToxicityModel:
    def __init__(self, texts: list[str], labels: np.ndarray, prior: float, seed: int = 11):
        self.kernel = LandmarkKernel(choose_landmarks(texts, labels))
        parts = [self.kernel.of_windows(texts_of(pa.array(texts[at:at + 200], pa.string())))
                 for at in range(0, len(texts), 200)]
        similar = np.concatenate([part for part, _ in parts])
        before = np.cumsum([0] + [len(part) for part, _ in parts])
        first = np.concatenate([start + at for (_, start), at in zip(parts, before)])
        side, share = 2 * labels - 1, labels.mean()
        weight = np.where(labels == 1, prior / share, (1 - prior) / (1 - share))
        windows = similar @ self.kernel.whiten
        self.scale = windows.std(axis=0) + 1e-3
        windows /= self.scale
        self.machine = {"w": np.zeros(windows.shape[1]), "b": np.zeros(1)}
        # Before there is a machine, the window most like all landmarks together is the worst.
        worst = worst_windows(similar.sum(axis=1), first)
        for _ in range(_ROUNDS):
            x = windows[worst]
            steps = Adam(self.machine, 0.02)
            for _ in range(600):
                short = (side * (x @ self.machine["w"] + self.machine["b"]) < 1) * weight * side / len(x)
                steps.apply({"w": 1e-3 * self.machine["w"] - short @ x, "b": -short.sum(keepdims=True)})
            worst = worst_windows(windows @ self.machine["w"], first)
        x = windows[worst]
        margin = x @ self.machine["w"] + self.machine["b"]
        self.curve = {"a": np.ones(1), "c": np.zeros(1)}
        steps = Adam(self.curve, 0.05)
        for _ in range(400):
            error = (sigmoid(self.curve["a"] * margin + self.curve["c"]) - labels) * weight / len(x)
            steps.apply({"a": (error * margin).sum(keepdims=True), "c": error.sum(keepdims=True)})

    def scores(self, texts: Texts) -> np.ndarray:
        """The score of the worst window of each text."""
        similar, first = self.kernel.of_windows(texts)
        margins = similar @ (self.kernel.whiten @ (self.machine["w"] / self.scale)) + self.machine["b"]
        margin = np.maximum.reduceat(margins, first) if len(first) else margins
        return sigmoid(self.curve["a"] * margin + self.curve["c"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel | None:
    """Train on the texts of ``docs`` that ``labels`` (doc_id, label 0 or 1) covers."""
    labels = labels.filter(F.col("label").isin(0, 1))
    chosen = labelled_texts(docs.filter(F.length("text") <= TRAINED_CHARS), labels, rows_per_label).collect()
    known = np.array([row["label"] for row in chosen], float)
    if len(set(known)) < 2:
        return None
    return ToxicityModel([row["text"] for row in chosen], known, labels.agg(F.avg("label")).first()[0])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with their ``toxicity``, 0 to 1."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            scores = model.scores(texts_of(batch.column("text"))) if model else np.zeros(batch.num_rows)
            yield batch.append_column("toxicity", pa.array(scores))
    docs = docs.drop("toxicity")
    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())]))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of four of five folds."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label")).filter(~held_out)
    model = fit_toxicity(docs.filter(~held_out), labels)
    return (score_toxicity(docs.select("doc_id", "text"), model).withColumnRenamed("toxicity", "score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))

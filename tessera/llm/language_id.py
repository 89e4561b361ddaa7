"""Language identification by a convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths slide over the bytes of a
window, each keeps its largest response, and a softmax layer turns the responses into languages. A
document's language is the one with the highest mean log-probability over all of its windows, so
whole texts count, whatever their length.

The network is trained in numpy on one excerpt each of a bounded number of labelled rows per language
(``rows_per_language``), then applied on the executors to batches of windows. Only text is read.

Null texts and texts without a letter are ``und`` with score 0. Repeated rows get equal results. Without
any labelled row every text is ``und``. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.training import Adam, fold, sample_per_label
from tessera.llm.words import Texts, in_slices, texts_of
from tessera.sources.tables import read_table

UNKNOWN = "und"
WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
ROWS_PER_LANGUAGE = 1500
_BATCH = 512
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def windows_of(texts: Texts, length: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All windows as rows of bytes, and the text of each. The last window of a text ends where the text
    does and overlaps the one before; shorter texts are filled up with zeros."""
    sizes = np.diff(texts.offsets)
    counts = -(-sizes // length)
    of_text = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(of_text)) - np.repeat(np.cumsum(counts) - counts, counts)
    inside = np.minimum(number * length, np.maximum(sizes[of_text] - length, 0))
    at = inside[:, None] + np.arange(length)
    filled = at < sizes[of_text][:, None]
    index = np.where(filled, texts.offsets[of_text][:, None] + at, 0)
    return np.where(filled, _LOWER[texts.data][index], 0).astype(np.uint8) if len(index) else \
        np.zeros((0, length), np.uint8), of_text


@dataclass
class ByteNetwork:
    languages: list[str]
    weights: dict[str, np.ndarray]

    def _responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Response of each filter at each place: windows x places x filters."""
        filters, places = self.weights[f"filter{width}"], windows.shape[1] - width + 1
        out = filters[0][windows[:, :places]]
        for j in range(1, width):
            out += filters[j][windows[:, j:places + j]]
        return out

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([self._responses(windows, width).max(axis=1) for width in WIDTHS], axis=1)
        logits = np.maximum(pooled + self.weights["bias"], 0) @ self.weights["out"] + self.weights["out_bias"]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        rows, best, pooled = np.arange(len(windows)), [], []
        for width in WIDTHS:
            responses = self._responses(windows, width)
            best.append(responses.argmax(axis=1))
            pooled.append(np.take_along_axis(responses, best[-1][:, None], 1)[:, 0])
        before = np.concatenate(pooled, axis=1) + self.weights["bias"]
        hidden = np.maximum(before, 0)
        logits = hidden @ self.weights["out"] + self.weights["out_bias"]
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        chances[rows, labels] -= 1
        chances /= len(windows)
        back = (chances @ self.weights["out"].T) * (before > 0)
        out = {"out": hidden.T @ chances, "out_bias": chances.sum(axis=0), "bias": back.sum(axis=0)}
        for i, width in enumerate(WIDTHS):  # only the place that won the pooling learns
            filters = np.zeros_like(self.weights[f"filter{width}"])
            mine = back[:, i * FILTERS:(i + 1) * FILTERS]
            for j in range(width):
                np.add.at(filters[j], (windows[rows[:, None], best[i] + j], np.arange(FILTERS)), mine)
            out[f"filter{width}"] = filters
        return out


def train_network(texts: list[str], languages: list[str], epochs: int = 8, seed: int = 5) -> ByteNetwork:
    rng, names = np.random.default_rng(seed), sorted(set(languages))
    weights = {f"filter{width}": rng.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS}
    weights |= {"bias": np.zeros(FILTERS * len(WIDTHS), np.float32), "out_bias": np.zeros(len(names), np.float32),
                "out": rng.normal(0, 0.2, (FILTERS * len(WIDTHS), len(names))).astype(np.float32)}
    network = ByteNetwork(names, weights)
    windows, of_text = windows_of(texts_of(pa.array(texts, pa.string())))
    labels = np.array([names.index(language) for language in languages], np.int64)[of_text]
    steps = Adam(weights, 0.01)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 128)):
            if len(rows):
                steps.apply(network.gradients(windows[rows], labels[rows]))
    return network


def fit_language_id(rows: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on ``rows`` (doc_id, text, lang): one excerpt from a place of its own in each chosen text."""
    chosen = sample_per_label(
        rows.filter("lang IS NOT NULL AND trim(text) <> ''").select(
            "doc_id", "lang", F.expr(f"substring(text, cast(1 + pmod(xxhash64(doc_id), "
                                     f"greatest(1, length(text) - {WINDOW})) as int), {WINDOW})").alias("text")),
        "lang", rows_per_language).collect()
    return train_network([row["text"] for row in chosen], [row["lang"] for row in chosen]) if chosen else None


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score (the predicted language's probability) of every document."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = batch.column("text").fill_null("")
            known = np.array([any(map(str.isalpha, text)) for text in texts.to_pylist()]) & (network is not None)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                windows, of_text = windows_of(texts_of(texts))
                sums = np.zeros((len(texts), len(network.languages)))
                for at in range(0, len(windows), _BATCH):
                    np.add.at(sums, of_text[at:at + _BATCH], network.log_probabilities(windows[at:at + _BATCH]))
                means = sums / np.maximum(np.bincount(of_text, minlength=len(texts)), 1)[:, None]
                chances = np.exp(means - means.max(axis=1, keepdims=True))
                best = means.argmax(axis=1)
                names[known] = np.array(network.languages, object)[best[known]]
                scores[known] = (chances.max(axis=1) / chances.sum(axis=1))[known]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(predict, "doc_id bigint, lang_pred string, score double"))


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learnt from three of four folds."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    return (identify(docs, fit_language_id(docs.filter(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))

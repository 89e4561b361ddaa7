"""Document quality from attention over passages.

A text is cut into passages of fixed length, and every passage is encoded: which kinds of characters
follow each other, and how often it repeats itself. Gated attention weighs the passages, the weighted
mean represents the document, and a logistic output gives the chance of good quality. Only documents
carry labels; encoder, attention and output are learnt together from them (multiple-instance learning).

Training takes a bounded number of labelled rows per label (``rows_per_label``) and at most
``_TRAINED_PASSAGES`` passages spread over each of them. Scoring reads whole texts.

Null and empty texts have one empty passage and get its score. Repeated rows get equal scores. Without
both labels every score is 0.5. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.training import Adam, fold, labelled_texts, sigmoid
from tessera.llm.words import Texts, in_slices, texts_of
from tessera.sources.tables import read_table

PASSAGE_BYTES = 256
ROWS_PER_LABEL = 1200
_TRAINED_PASSAGES = 48
_KINDS = 14
#: Kinds of bytes: a-z, A-Z, digits, space, line break, full stop, comma, exclamation mark, bar, symbols,
#: other ASCII, first and further bytes of other characters, and the filling after a text's end.
_KIND = np.full(257, 10, np.uint16)
for _kind, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), b" ", b"\n", b".", b",", b"!", b"|",
                                b"#*$%&<>@+=~^", [], range(0xC0, 0x100), range(0x80, 0xC0), [256]]):
    _KIND[list(_bytes)] = _kind


def encode_passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text (one at least)."""
    sizes = np.diff(texts.offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    of_text = np.repeat(np.arange(len(texts)), counts)
    start = (np.arange(len(of_text)) - np.repeat(np.cumsum(counts) - counts, counts)) * PASSAGE_BYTES
    at = start[:, None] + np.arange(PASSAGE_BYTES)
    filled = at < sizes[of_text][:, None]
    data = np.append(texts.data, np.uint8(0))
    raw = np.where(filled, data[np.where(filled, texts.offsets[of_text][:, None] + at, 0)], 256).astype(np.uint16)
    kinds, n = _KIND[raw], len(raw)
    pairs = kinds[:, :-1] * _KINDS + kinds[:, 1:] + (np.arange(n) * _KINDS ** 2)[:, None]
    held = np.maximum(filled.sum(axis=1), 1)
    follows = np.bincount(pairs.ravel(), minlength=n * _KINDS ** 2).reshape(n, -1) / held[:, None]
    grams = raw.astype(np.uint64)
    grams = np.sort(grams[:, :-3] << np.uint64(27) | grams[:, 1:-2] << np.uint64(18)
                    | grams[:, 2:-1] << np.uint64(9) | grams[:, 3:], axis=1)
    distinct = (grams[:, 1:] != grams[:, :-1]).sum(axis=1) / held
    return np.column_stack([np.sqrt(follows), distinct, held / PASSAGE_BYTES]).astype(np.float32), counts


class AttentionModel:
    """Gated attention over encoded passages; ``starts`` are the places where documents begin."""

    def __init__(self, features: int, hidden: int = 24, gates: int = 12, seed: int = 3):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (features, hidden), "view": (hidden, gates), "gate": (hidden, gates), "weigh": (gates,),
                  "out": (hidden,)}
        self.weights = {k: rng.normal(0, shape[0] ** -0.5, shape) for k, shape in shapes.items()}
        self.weights |= {"encode_bias": np.zeros(hidden), "out_bias": np.zeros(1)}

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(counts) - counts
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(h @ w["view"]), sigmoid(h @ w["gate"])
        energy = (view * gate) @ w["weigh"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), counts))
        attention = energy / np.repeat(np.add.reduceat(energy, starts), counts)
        document = np.add.reduceat(attention[:, None] * h, starts)
        return {"h": h, "view": view, "gate": gate, "attention": attention, "document": document,
                "score": sigmoid(document @ w["out"] + w["out_bias"])}

    def gradients(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, counts)
        error = (f["score"] - labels) / len(labels)
        to_document = np.repeat(error[:, None] * w["out"], counts, axis=0)
        to_attention = (to_document * f["h"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(f["attention"] * to_attention, np.cumsum(counts) - counts), counts)
        to_energy = f["attention"] * (to_attention - mean)
        to_view = to_energy[:, None] * w["weigh"] * f["gate"] * (1 - f["view"] ** 2)
        to_gate = to_energy[:, None] * w["weigh"] * f["view"] * f["gate"] * (1 - f["gate"])
        to_h = f["attention"][:, None] * to_document + to_view @ w["view"].T + to_gate @ w["gate"].T
        to_h *= 1 - f["h"] ** 2
        return {"encode": x.T @ to_h, "encode_bias": to_h.sum(axis=0), "view": f["h"].T @ to_view,
                "gate": f["h"].T @ to_gate, "weigh": (f["view"] * f["gate"]).T @ to_energy,
                "out": f["document"].T @ error, "out_bias": error.sum(keepdims=True)}


def train_attention(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, seed: int = 3) -> AttentionModel:
    """``bags``: the encoded passages of each document."""
    model, rng = AttentionModel(bags[0].shape[1], seed=seed), np.random.default_rng(seed)
    steps = Adam(model.weights, 0.01)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 64)):
            counts = np.array([len(bags[i]) for i in rows])
            steps.apply(model.gradients(np.concatenate([bags[i] for i in rows]), counts, labels[rows]))
    return model


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        features, counts = encode_passages(texts_of(batch.column("text")))
        bags = []
        for end, count in zip(np.cumsum(counts), counts):
            spread = np.unique(np.linspace(end - count, end - 1, min(count, _TRAINED_PASSAGES)).astype(int))
            bags.append(features[spread].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(bags, pa.binary())], ["label", "passages"])


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> AttentionModel | None:
    """Train on the texts of ``docs`` that ``labels`` (doc_id, label 0 or 1) covers. They are encoded on the
    executors."""
    chosen = (labelled_texts(docs, labels.filter(F.col("label").isin(0, 1)), rows_per_label)
              .select(F.col("label").cast("int").alias("label"), "text")
              .mapInArrow(_encoded, "label int, passages binary").collect())
    known = np.array([row["label"] for row in chosen], float)
    if len(set(known)) < 2:
        return None
    width = _KINDS ** 2 + 2
    return train_attention([np.frombuffer(row["passages"], np.float32).reshape(-1, width) for row in chosen], known)


def score_quality(docs: DataFrame, model: AttentionModel | None, prior: float = 0.5) -> DataFrame:
    """doc_id and score of every document. The model sees both labels equally often; ``prior`` is the
    share of label 1 that scores should reflect."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            scores = np.full(batch.num_rows, 0.5)
            if model:
                chance = model.forward(*encode_passages(texts_of(batch.column("text"))))["score"]
                scores = chance * prior / (chance * prior + (1 - chance) * (1 - prior))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(scored, "doc_id bigint, score double"))


def run_quality_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labels of four of five folds."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label")).filter(~held_out)
    model = fit_quality_model(docs.filter(~held_out), labels)
    return (score_quality(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))

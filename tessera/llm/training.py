"""Training rows and small numpy helpers shared by the trained operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: checksum of its id as text, modulo ``folds``. Null ids fall in fold 0."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def sample_per_label(rows: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of each label value, chosen by a hash of the document id. Labels are counted
    first, and of a common label only about twice as many rows as needed are looked at together."""
    counts = {row[label]: row["count"] for row in rows.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(2.0 * most / count)).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    rows = rows.filter(place < share * 1_000_000 + 1)
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return rows.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= most).drop("_rank")


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """doc_id, text and label of at most ``most`` documents per label. Ids are chosen first, so that only
    their texts move."""
    known = labels.filter("label IS NOT NULL").join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = sample_per_label(known.select("doc_id", "label"), "label", most)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")


class Adam:
    """Adam steps over a dict of arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def apply(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9 ** self.step), self.square[k] / (1 - 0.999 ** self.step)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x)))

"""Trained operators on held-out documents, and on odd rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import language_id, quality_model, toxicity
from tessera.llm.words import texts_of


def test_languages_of_held_out_documents(spark, data_root, odd_docs, no_docs):
    tables = f"{data_root}/sf0.01"
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    got = language_id.run_language_id(spark, tables).join(known, "doc_id").filter("held_out")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    network = language_id.fit_language_id(odd_docs)
    found = {row["doc_id"]: row["lang_pred"] for row in language_id.identify(odd_docs, network).collect()}
    assert found[3] == found[4] == found[5] == "und" and found[1] in ("en", "de")
    assert language_id.identify(no_docs, network).count() == 0
    assert language_id.fit_language_id(no_docs) is None


@pytest.mark.parametrize("run, label, least", [(quality_model.run_quality_model, "quality", 0.9),
                                               (toxicity.run_toxicity, "toxic", 0.9)])
def test_labels_of_held_out_documents(spark, data_root, run, label, least):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    got = run(spark, tables).join(labels, "doc_id").filter("held_out")
    assert got.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > least


def test_models_score_odd_rows(odd_docs, no_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label")).distinct()
    toxic, quality = toxicity.fit_toxicity(odd_docs, labels), quality_model.fit_quality_model(odd_docs, labels)
    for scored, column in ((toxicity.score_toxicity(odd_docs, toxic), "toxicity"),
                           (quality_model.score_quality(odd_docs, quality), "score")):
        assert scored.filter(F.col(column).between(0, 1)).count() == 11
    assert toxicity.fit_toxicity(no_docs, labels) is None and quality_model.fit_quality_model(no_docs, labels) is None
    assert toxicity.score_toxicity(no_docs, None).count() == quality_model.score_quality(no_docs, None).count() == 0


def test_gapped_insults_stay_close():
    kernel = toxicity.LandmarkKernel(["idiot", "scum"])
    near = kernel.of_texts(texts_of(pa.array(["idiot", "id-iot", "i d i o t", "idxiot", "the best of all"])))[:, 0]
    assert near[0] == near[1] == near[2] > near[3] > 3 * near[4]


def test_one_insult_decides_at_any_length():
    """All texts are made up for the test."""
    rng = np.random.default_rng(3)
    words = np.array([a + b + c for a in ("ta", "ber", "lon", "fi") for b in ("no", "ra", "gel") for c in ("n", "ver", "sa")])

    def text(size, *insults):
        plain = rng.choice(words, size).tolist()
        for at, insult in zip(rng.integers(0, size, len(insults)), insults):
            plain.insert(at, insult)
        return " ".join(plain)

    insult = "you are an idiot and scum"
    texts = [text(size, *[insult] * (i % 2)) for i, size in enumerate(rng.integers(20, 400, 400))]
    model = toxicity.ToxicityModel(texts, np.arange(400) % 2.0, 0.1)
    scores = model.scores(texts_of(pa.array([text(n, *found) for n in (30, 1000, 10_000) for found in ((), (insult,))] + [None])))
    assert (scores >= 0.5).tolist() == [False, True] * 3 + [False]

"""Quality and language models: held-out accuracy on made-up texts, gradients, and odd inputs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from evpulse.llm import language
from evpulse.llm.language import PAD, LanguageModel, languages, train_language
from evpulse.llm.quality import quality_scores, train_quality
from pyspark.sql import functions as F

SOUNDS = {"xa": ["ta", "ri", "mon", "ku "], "yb": ["sch", "ung ", "ver", "ei"], "zc": ["ção ", "lhe", "nh", "os "]}


@pytest.fixture(scope="module")
def corpus(spark):
    """Three invented languages; every third text is bad, with signs after its words or one word over and over."""
    pick, rows = random.Random(5), []
    for i in range(900):
        lang = pick.choice(list(SOUNDS))
        text = "".join(pick.choices(SOUNDS[lang], k=pick.randint(30, 200)))
        bad = i % 3 == 0
        text = (text.replace(" ", "%% ") if i % 2 else (text.split()[0] + " ") * 40) if bad else text
        rows.append((i, text, lang, int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").cache()


def test_quality_of_held_out_texts(corpus, docs, texts):
    model = train_quality(corpus.drop("quality"), corpus.select("doc_id", "quality", "text"))
    right = quality_scores(corpus, model).where("crc32(cast(doc_id as string)) % 5 = 0").selectExpr("avg(cast(predicted = quality as int))").first()[0]
    assert right > 0.95
    scored = quality_scores(docs.withColumnRenamed("n", "score"), model)
    assert scored.where("score between 0 and 1").count() == len(texts)


@pytest.mark.parametrize("labels, expected", [([], 1), ([(i, 0) for i in range(50)], 0), ([(i, 1) for i in range(50)] + [(None, 0), (3, None)], 1)])
def test_quality_without_two_classes(spark, corpus, labels, expected):
    model = train_quality(corpus.drop("quality"), spark.createDataFrame(labels, "doc_id long, quality int"))
    assert quality_scores(corpus, model).where(f"predicted <> {expected}").count() == 0


def test_languages_of_held_out_texts(corpus, docs, texts):
    model = train_language(corpus)
    right = languages(corpus, model).where("crc32(cast(doc_id as string)) % 5 = 0").selectExpr("avg(cast(lang_pred = lang as int))").first()[0]
    assert right > 0.95
    found = {r.doc_id: r for r in languages(docs, model).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (4, 5, 6)) and found[9].lang_pred in SOUNDS
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == len({i for i, _ in texts})


def test_only_bounded_parts_of_long_texts_are_learned_from(spark, corpus, monkeypatch):
    long = corpus.withColumn("text", F.when(F.col("doc_id") < 5, F.repeat("text", 20_000)).otherwise(F.col("text")))
    learned = []
    monkeypatch.setattr(language, "fit_language", lambda texts, names: learned.append(texts))
    train_language(long)
    assert learned[0].type == pa.binary() and max(len(t.as_py()) for t in learned[0]) == language.SAMPLE_BYTES
    model = train_quality(long.drop("quality"), corpus.select("doc_id", "quality"))
    assert quality_scores(corpus, model).where("predicted <> quality").count() < 45


def test_gradients_equal_measured_slopes():
    model, random_codes = LanguageModel.fresh(["a", "b", "c"], 4), np.random.default_rng(0)
    codes, truth = random_codes.integers(0, 255, (10, 6)).astype(np.intp), np.array([0, 1, 2, 0, 1, 2])
    codes[7:, 2] = PAD
    for w, g in zip(model.weights(), model.gradients(codes, truth)[1]):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        before, losses = w[at], []
        for step in (0.01, -0.01):
            w[at] = before + step
            losses.append(model.gradients(codes, truth)[0])
        w[at] = before
        assert abs((losses[0] - losses[1]) / 0.02 - g[at]) < 0.02 * abs(g[at]) + 1e-4


def test_no_documents(no_docs, docs):
    assert languages(no_docs, train_language(no_docs)).count() == 0
    assert languages(docs, train_language(no_docs)).where("lang_pred <> 'und'").count() == 0

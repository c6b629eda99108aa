"""Language models: probabilities that add up, held-out accuracy and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.language import LanguageModel, identify_languages, ngram_hashes, training_texts
from tidemark.llm.queries import document_languages


def test_probabilities_of_the_next_character_add_up_to_one():
    model = LanguageModel.fit({"a": ["abba abab baba"], "b": ["baab bbba cab"]})
    for context in ("ab", " a", "bab", "cc"):
        rows = []
        for c in (0, *map(ord, "abc")):
            codes = np.array([0, *(ord(x) if x != " " else 0 for x in context), c], np.uint64)
            rows.append(np.exp(model._log_probabilities(ngram_hashes(codes))[-1]))
        assert np.allclose(np.sum(rows, 0), 1, atol=0.05)


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.98
    assert 0 <= right[1] <= right[2] <= 1


def test_odd_rows(spark):
    english, german = "the cat sat on the mat and the dog ran " * 3, "der Hund und die Katze sind nicht im Haus " * 3
    rows = [(1, english, "en"), (2, german, "de"), (3, "12 34 !", "en"), (4, None, "de"), (5, "", None),
            (6, "the dog and the cat", None), (6, "the dog and the cat", None), (None, "die Katze und der Hund " * 9000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    found = sorted((r.doc_id or 0, r.lang_pred) for r in identify_languages(docs, docs).collect())
    assert found == [(0, "de"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en")]
    assert {r.lang_pred for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), docs).count() == 0


def test_limits_come_from_texts_the_models_have_not_seen():
    rng = random.Random(11)
    texts = {name: [" ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(rng.randint(20, 60)))
                    for _ in range(1200)] for name, letters in (("a", "aeioumnprst"), ("b", "aeiouzkwgdh"))}
    model = LanguageModel.fit({name: t[:1000] for name, t in texts.items()}, accepted=0.9)
    for name, t in texts.items():
        found, _, rejected = model.predict(t[1000:])
        assert set(found) == {name}
        assert 0.04 < rejected.mean() < 0.2
    assert model.predict(["qqqq jjjj xxxx vvvv ffff"])[2].all()


def test_training_takes_whole_texts(spark):
    rows = [(k, "x" * 70 + str(k), "a") for k in range(9)] + [(10, "y" * 500, "b"), (11, None, "b"), (12, "z", None)]
    found = training_texts(spark.createDataFrame(rows, "doc_id int, text string, lang string"), 5, 150)
    assert [len(t) for t in found["a"]] == [71, 71, 71] and found["b"] == ["y" * 500]

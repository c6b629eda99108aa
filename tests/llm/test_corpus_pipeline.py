"""Stages of the corpus pipeline on made-up texts."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import write_tables


def test_quality_stage_keeps_what_it_learned_out_of_the_plan(spark, tmp_path):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(150)]
    texts = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(60)] + ["too short", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(60)], "doc_id long, quality int")
    folder = write_tables(spark, tmp_path, {"documents": docs, "labels": labels})
    kept = corpus_pipeline.drop_poor_quality(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(60))
    # Spark keeps the text of each plan in the driver's memory; thousands of learned numbers would fill it.
    assert len(kept._jdf.queryExecution().toString()) < 100_000


def test_token_stage_runs_one_python_step_at_a_time(spark):
    texts = ["Hello  world", None, "", "Grüße, 日本 don't\n\n12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = corpus_pipeline.encode(spark, docs, "")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [(r.doc_id, r.ids, r.decoded) for r in encoded.orderBy("doc_id").collect()] == [
        (k, library.encode(t or "", add_special_tokens=False).ids, t or "") for k, t in enumerate(texts)]
    # Each step in a plan is a Python process of its own for every core, and they all hold texts at once.
    assert encoded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1

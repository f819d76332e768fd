"""What the text operators and the pipeline do with empty tables, repeated rows, nulls and one-sided labels. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sitepulse.functions.settings import setting
from sitepulse.llm import jobs
from sitepulse.llm.credentials import find_credentials, fit_credentials
from sitepulse.llm.quality import fit_quality, quality_score

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars int",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def _write(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    _write(spark, folder)
    return folder


@pytest.mark.parametrize("job", [
    jobs.near_duplicate_vectors, jobs.benchmark_passages, jobs.toxic_documents, jobs.encoded_documents, jobs.similar_documents,
    jobs.sharded_documents, jobs.page_texts, jobs.document_quality, jobs.document_languages, jobs.document_credentials,
    jobs.clustered_vectors, jobs.document_manifest, jobs.closest_embeddings, corpus_pipeline.run,
])
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([1, 1], 1), ([0, 0], 0), ([None, 2], 0.5)])
def test_quality_from_labels_of_one_kind(spark, labels, score):
    docs = spark.createDataFrame([(0, "A good text."), (1, None)], "doc_id bigint, text string")
    model = fit_quality(docs, spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, quality int"))
    assert [r.s for r in docs.select(quality_score(F.col("text"), model).alias("s")).collect()] == pytest.approx([score] * 2)


def test_pipeline_keeps_repeated_rows_once_and_takes_nulls(spark, tmp_path):
    rng = random.Random(7)
    words = [f"{a}{b}" for a in ("ba", "ko", "mi", "ru", "se", "ta") for b in ("len", "dor", "nis", "ver", "mal", "")]
    rows = [(i, " ".join(rng.choices(words, k=60)), "en", None, None) for i in range(40)]
    rows += [(90, None, None, None, None), (91, "", "en", "s", 0), (92, rows[3][1], None, "s", 1)]
    _write(spark, str(tmp_path), documents=rows * 2)
    got = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(got) == [*range(40), 90, 91]


def test_texts_without_copies_are_not_shuffled(spark):
    rows = [(i, f"text number {i % 50} has no copy", "en", "s", 0) for i in reversed(range(60))]
    docs = spark.createDataFrame(rows, SCHEMAS["documents"])
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        left = [r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(left) == list(range(50))
    assert [i for i in left if i >= 10] == [*reversed(range(10, 50))]  # a shuffle would have changed their order


def test_field_finds_secrets_that_no_pattern_covers(spark):
    # All secrets here are made up for the test.
    rng = random.Random(8)
    words = "the quick team met in room 12 on 2023-05-17 and sold 1,250 units of version 3.14 at https://example.org/a/b-2 for 99 each".split()
    text = lambda: rng.choices(words, k=60)
    rows = [(i, " ".join([*text(), *([f'token = "{rng.getrandbits(160):040x}"'] if i % 4 == 0 else []), *text()])) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    secrets = ["hunter2x9Qz77abC", "9fA3kd8LmQ27xZpT0b", "Zk3vB8qLmN5xW2yR7t", "Qw8rT5yU2iO9pA3s", "4kJ8hG6fD2sA0pL9"]
    new = [f"Write this down, pwd: {secrets[0]} and go", f"private_key = {secrets[1]}", f"auth='{secrets[2]}' is new", f"db_pass={secrets[3]} now", f"client-id: {secrets[4]}"]
    clean = [" ".join(text()) for _ in range(200)]
    model = fit_credentials(docs.repartition(7))
    again = fit_credentials(docs.repartition(3))
    assert (model.weights == again.weights).all()  # the same places, however the rows are dealt out
    table = spark.createDataFrame(list(enumerate(new + clean)), "doc_id bigint, text string")
    found = table.select("text", F.inline(find_credentials(F.col("text"), model))).collect()
    values = [r.text[r.start : r.end] for r in found]
    assert sum(s in values for s in secrets) >= 4 and len(set(values) - set(secrets)) <= 2

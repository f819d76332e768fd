"""Languages with few documents beside one with many copies, and labels that are missing."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitepulse.llm.language import fit_languages, language


def test_rare_language_is_known_beside_many_copies_of_another(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 200").select("doc_id", "text", "lang")
    frequent = docs.where("lang = 'en'").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(7)))).selectExpr("doc_id * 10 + copy AS doc_id", "text", "lang")
    french = docs.where("lang = 'fr'").dropDuplicates(["text"]).orderBy("doc_id")
    known = french.limit(6).checkpoint()
    model = fit_languages(frequent.unionByName(known.selectExpr("-doc_id AS doc_id", "text", "lang")))
    others = french.join(known, "doc_id", "left_anti").select(language(F.col("text"), model)["lang"].alias("lang")).toPandas()["lang"]
    assert len(others) > 20 and (others == "fr").mean() >= 0.9


def test_no_labels_and_no_letters(spark):
    docs = spark.createDataFrame([(1, "words without a label", None), (2, None, None)], "doc_id bigint, text string, lang string")
    assert {r[0] for r in docs.select(language(F.col("text"), fit_languages(docs))["lang"]).collect()} == {"und"}
    one = spark.createDataFrame([(1, "only one language", "xx"), (2, None, "xx"), (3, "12 ?", "xx"), (3, "", "yy")], "doc_id bigint, text string, lang string")
    assert [r[0] for r in one.select(language(F.col("text"), fit_languages(one))["lang"]).collect()] == ["xx", "und", "und", "und"]

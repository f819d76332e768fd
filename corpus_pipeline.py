"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, documents, folder with the other tables) and returns the documents it
keeps, with the columns of `documents`; the last one adds their token ids. Between
stages the documents are written to the shared folder, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.credentials import fit_credentials, mask_credentials
from sitepulse.llm.decontaminate import remove_passages
from sitepulse.llm.idfilter import may_be_in
from sitepulse.llm.jaccard import jaccard_components
from sitepulse.llm.pieces import encode
from sitepulse.llm.quality import fit_quality, quality_score
from sitepulse.llm.storage import saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labelled ones, finds more likely bad than good."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies, and repeated rows once."""
    groups = saved(jaccard_components(docs))
    copies = groups.where("doc_id <> component_id").select("doc_id")
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    found = F.col("doc_id").isNotNull() & may_be_in(copies.union(repeated), "doc_id")
    # Only documents that may have to go are shuffled; the texts of all others stay where they are read.
    unsure = docs.where(found).join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id"])
    return docs.where(~found).unionByName(unsure)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts, and drop documents that are mostly such passages."""
    left = remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mask in place of credentials."""
    left = docs.withColumn("text", mask_credentials(F.col("text"), fit_credentials(docs)))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's piece ids."""
    return docs.withColumn("pieces", encode(F.col("text")))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", remove_benchmark_passages),
    ("secrets", mask_secrets),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table `documents`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

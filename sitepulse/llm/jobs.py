"""Jobs of this package: functions of (spark, folder with the tables) that return a DataFrame.

Models learn from labels only where a checksum of the document's number allows, so the
remaining documents (`held_out`) show how well a model does on unseen text.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.clusters import cluster_vectors
from sitepulse.llm.credentials import find_credentials, fit_credentials
from sitepulse.llm.decontaminate import passages
from sitepulse.llm.embeddings import near_vectors
from sitepulse.llm.jaccard import jaccard_components
from sitepulse.llm.language import fit_languages, language
from sitepulse.llm.manifest import build_manifest, digest, field, fold, proof_digest
from sitepulse.llm.pieces import decode, encode
from sitepulse.llm.quality import fit_quality, quality_score
from sitepulse.llm.search import closest_vectors
from sitepulse.llm.sharding import shard_documents
from sitepulse.llm.storage import saved
from sitepulse.llm.toxicity import fit_toxicity, toxicity_scores
from sitepulse.llm.webpages import main_text


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(n: int, k: int) -> Column:
    """Whether a document belongs to fold k of n."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n == k


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with a cosine similarity of at least 0.95."""
    return near_vectors(_table(spark, root, "embeddings"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in ten-word passages of benchmark items, and in which items."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = passages(docs, _table(spark, root, "benchmark"), clean=False)
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "ranges",
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labels of four fifths of them."""
    docs, held_out = _table(spark, root, "documents").select("doc_id", "text"), _fold(5, 0)
    model = fit_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    scored = toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids of a public vocabulary, and whether decoding gives its text back."""
    docs = _table(spark, root, "documents").select("doc_id", "text", encode(F.col("text")).alias("pieces"))
    return docs.select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.length("text").alias("n_chars"),
        decode(F.col("pieces")).eqNullSafe(F.col("text")).alias("restored"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return jaccard_components(_table(spark, root, "documents"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of 16 shards of near equal size in bytes."""
    placed, _ = shard_documents(_table(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(_table(spark, root, "pages"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from labels of two thirds of them."""
    docs, held_out = _table(spark, root, "documents").select("doc_id", "text"), _fold(3, 1)
    model = fit_quality(docs, _table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs, held_out = _table(spark, root, "documents").select("doc_id", "text", "lang"), _fold(4, 2)
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Spans of credentials in every document as kind:start:end, in code points."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    spans = docs.select("doc_id", find_credentials(F.col("text"), fit_credentials(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    joined = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = joined(F.filter("found", lambda s: s["kind"] != "learned"))
    return spans.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
    )


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen clusters of vectors, with their inertia and a checksum of each centroid."""
    found, centroids = cluster_vectors(_table(spark, root, "embeddings"))
    found = saved(found)
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    of_cluster = lambda values: F.element_at(F.array(*map(F.lit, values or [None])), F.col("cluster") + 1)
    return found.select(
        "vec_id", "cluster", "distance",
        of_cluster([inertia.get(c, 0) for c in range(len(centroids))]).cast("bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        of_cluster([sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]).cast("string").alias("centroid_sha256"),
    )


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in a Merkle manifest, and whether its proof still holds.

    Half of the documents are checked with the line breaks taken out of their text, as if they had been damaged.
    """
    docs = _table(spark, root, "documents")
    damaged = F.when(_fold(2, 0), F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaf = lambda text: digest(*map(field, [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]))
    row = F.struct("doc_id", leaf(damaged).alias("found"))
    manifest = build_manifest(docs.select(F.col("source").alias("group"), F.col("doc_id").alias("key"), leaf(F.col("text")).alias("digest"), row.alias("row")))
    proofs = manifest.proofs.select(
        "row.doc_id", F.col("digest").alias("leaf"), F.col("group_top").alias("subroot"), F.lit(manifest.root).cast("string").alias("root"),
        proof_digest(F.col("path")).alias("proof_sha256"), fold(F.col("row.found"), F.col("path")).alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def closest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product with each fiftieth vector."""
    return closest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)

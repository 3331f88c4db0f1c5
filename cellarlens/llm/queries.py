"""The training-data jobs over a folder of Parquet tables, each with its production settings."""

from __future__ import annotations

import os
import secrets
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellarlens.llm import (centroids, graph_search, language, manifest, packing, piece_codec, quality_rules, sharding,
                            simhash, site_quality, surrogates, toxicity, warc)
from cellarlens.llm.folds import held_out
from cellarlens.session import run_dir
from cellarlens.sources.tables import read_table

TOXIC_SCORE = 0.7
SURROGATE_KEY = "spark.cellarlens.surrogateKey"


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The key for surrogates from the session's settings; without one, a new key for each run."""
    return spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)


def quality_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with their text statistics."""
    return quality_rules.quality_verdicts(read_table(spark, sf_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return graph_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens, with the packed ids' checksum."""
    packed = packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=True)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(spark))


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to pieces and decoded again: how many ids, their checksum, and whether the text came back."""
    model = tokenizer_file("piece_bpe_32k.model")
    back = piece_codec.decode(piece_codec.encode(read_table(spark, sf_dir, "documents"), model), model)
    return back.select("doc_id", F.octet_length("ids").alias("n_bytes"), F.crc32("ids").alias("ids_crc32"),
                       (F.crc32(F.col("text").cast("binary")) == F.col("text_crc32")).alias("text_returned")) \
        .select("doc_id", (F.col("n_bytes") / 4).cast("long").alias("n_ids"), "ids_crc32", "text_returned")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw the labels of the held-out third."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = toxicity.train(docs, labels.where(~held_out()))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def site_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every page and document by its own text and its site's record.

    A page belongs to its URL's host and folder.  Documents have no URL, so the record of
    their source is used.  Labels of the held-out third of documents are not learnt from.
    """
    pages = site_quality.page_texts(read_table(spark, sf_dir, "pages"))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", F.concat(F.lit("source "), F.coalesce("source", F.lit(""))).alias("host"), F.lit("").alias("path"), "text")
    return site_quality.site_quality(docs.unionByName(pages, allowMissingColumns=True),
                                     read_table(spark, sf_dir, "labels").where(~held_out()),
                                     also=("page_id", "host", "path"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, by filters that never saw the held-out third."""
    docs = read_table(spark, sf_dir, "documents")
    filters = language.train(docs.where(~held_out()))
    return language.identify(docs, filters).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to web archives and read back, in the order of the capture index."""
    pages = read_table(spark, sf_dir, "pages")
    history = warc.archive_pages(pages, run_dir(spark, "archives"), datetime.now(timezone.utc))
    return history.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url_key", "captured_at")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard among 16 of nearly equal bytes, equal texts together, and its slot there."""
    return sharding.shard_documents(read_table(spark, sf_dir, "documents"), shards=16) \
        .withColumn("grown_shard", F.lit(None).cast("int"))


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in the dataset's Merkle manifest, and whether its proof still holds.

    To show what a proof detects, the texts of about a third of the documents are lower-cased
    before they are checked.
    """
    docs = read_table(spark, sf_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaf = manifest.leaf_digest(*fields, F.col("text"))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"),
                         F.when(changed, manifest.leaf_digest(*fields, lowered)).otherwise(leaf).alias("claimed"))
    return (manifest.with_proofs(leaves, "lang", "doc_id")
            .select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
                    manifest.folded(F.col("claimed"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable vector's cluster among eight, its distance, and the clusters' figures."""
    return centroids.cluster(read_table(spark, sf_dir, "embeddings"), k=8, rounds=10)

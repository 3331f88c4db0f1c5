"""From raw documents to packed training sequences.

Each stage works on the documents that the stage before kept; what it decides takes
effect in the table that it hands on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellarlens.llm import language, packing, simhash, surrogates, toxicity
from cellarlens.llm.queries import TOXIC_SCORE, surrogate_key, tokenizer_file
from cellarlens.session import materialize, run_dir
from cellarlens.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.3


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``, which are stored first so that Spark knows their size."""
    return docs.join(materialize(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti") \
        .select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the collection: those without letters or mostly in unknown words go."""
    found = language.identify(docs, language.train(docs))
    return _without(docs, found.where((F.col("lang_pred") == language.UNKNOWN)
                                      | (F.col("score") < MIN_LANGUAGE_SCORE)))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, toxicity.score(docs, model).where(F.col("score") >= TOXIC_SCORE))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.deduplicate(docs, words_per_shingle=4, max_bits=4)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data in their texts."""
    changed = surrogates.replace_personal_data(docs, surrogate_key(spark)).select(docs.columns)
    return changed.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece of every document and their place in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = run_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)

"""One function per corpus job: ``(spark, tables_dir) -> DataFrame``, over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresettle.llm import (
    byte_bpe,
    html_text,
    language_id,
    language_model,
    near_duplicates,
    packing,
    phrases,
    quality_model,
    quality_rules,
    shingle_join,
    top_products,
    url_rules,
)
from faresettle.llm.sampling import fold

#: Which sites and sections the corpus takes.
SITE_RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return quality_rules.judge_quality(table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the site rules."""
    return url_rules.judge_urls(table(spark, tables_dir, "pages"), spark.sql(SITE_RULES))


def tokenizer_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with the 50k byte-level vocabulary."""
    return byte_bpe.token_digests(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def quality_weights(spark: SparkSession, tables_dir: str):
    """The quality classifier, learned from two of three folds of the labelled documents."""
    learn = fold("doc_id", 3) != 1
    return quality_model.train(
        table(spark, tables_dir, "documents").where(learn), table(spark, tables_dir, "labels").where(learn)
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by the quality classifier; one fold of labels is held out of training."""
    scored = quality_model.score_texts(table(spark, tables_dir, "documents"), quality_weights(spark, tables_dir))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; one fold of four is held out of training."""
    docs = table(spark, tables_dir, "documents")
    network = language_id.train(docs.where(fold("doc_id", 4) != 2))
    return language_id.predict(docs, network).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by the language model; one fold of seven is held out of training."""
    docs = table(spark, tables_dir, "documents")
    scored = language_model.score_texts(docs, docs.where(fold("doc_id", 7) != 2))
    return scored.withColumn("held_out", fold("doc_id", 7) == 2)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_text.extract_text(table(spark, tables_dir, "pages"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_products.top_products(table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents with their near-duplicates."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"))


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules, unchanged."""
    return quality_rules.keep_passing(docs)


def keep_by_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier takes for good ones, unchanged.

    It learns from the raw documents, as the rules before it have removed most examples of bad ones.
    """
    return quality_model.keep_good(docs, quality_weights(spark, tables_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, unchanged."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_kept(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return phrases.mine_phrases(table(spark, tables_dir, "documents"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by links between their sets of shingles."""
    return shingle_join.shingle_groups(table(spark, tables_dir, "documents"))

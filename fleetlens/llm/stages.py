"""Stages of the corpus pipeline: each applies one operator's decisions to a table of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe, decontaminate, ngram_join, queries, secret_scan, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    model = toxicity.fit_toxicity(docs, queries.training_labels(spark, tables_dir))
    return toxicity.score_toxicity(docs, model, out="_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts whose five-word shingles have a Jaccard similarity of 0.8 or more, the one with the smallest id.

    Rows repeated with the same id and text stay once.  A row without an id
    can't be told from another and stays.
    """
    groups = ngram_join.link_similar(docs, percent=80, words=5).checkpoint()
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    left = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():  # then one pass over the texts is enough
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    copies = decontaminate.find_benchmark_copies(docs, queries.table(spark, tables_dir, "benchmark"))
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return bpe.encode_texts(docs, queries.tokenizer_json(), keep=[c for c in docs.columns if c != "text"])

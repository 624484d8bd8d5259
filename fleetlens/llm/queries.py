"""Corpus jobs over a table folder: each runs one operator over a whole table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe, decontaminate, html_text, ngram_join, quality, secret_scan, simhash, simhash_links, token_counts, toxicity, warc, whitening
from fleetlens.session import new_output_dir, ship_package


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)  # the operators run Python functions of this package on the executors
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    encoded = bpe.encode_texts(table(spark, tables_dir, "documents"), tokenizer_json())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that models may learn from: a fifth of the documents, by checksum of the id, is held out."""
    return table(spark, tables_dir, "labels").where(~held_out())


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, training_labels(spark, tables_dir))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document among texts that share nine tenths of their three-word shingles."""
    return ngram_join.link_similar(table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of every document and of an edited form of it."""
    return simhash.fingerprint_edits(table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its WARC record tells it, after writing and reading the archives."""
    folder = new_output_dir(spark, "warc")
    warc.write_archive(table(spark, tables_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of those found by pattern alone, and all spans."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    base = F.sha2(secret_scan.listed(of("assign", "access", "hex")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, secret_scan.listed(F.col("spans")).alias("spans"))


def benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question and how much of it was found."""
    return decontaminate.find_benchmark_copies(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a vocabulary of word pieces, scored by their rank."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), token_counts.rank_scores(ranked_pieces()))


def ranked_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> list[str]:
    """The pieces of a sentencepiece vocabulary by falling score, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [model.id_to_piece(i) for i in sorted(ids, key=lambda i: (-model.get_score(i), i))]


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents worth keeping for training, with their expected grade.

    Ratings: 0 poor, 1 good but toxic, 2 good.  A document stays if a grade of 1 or more is likelier than not.
    """
    docs = table(spark, tables_dir, "documents")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    model = quality.fit_grades(docs, training_labels(spark, tables_dir).withColumn("grade", grade))
    return quality.grade_texts(docs, model).where("p_good >= 0.5")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, tables_dir, "pages")
    return html_text.extract_text(pages, html_text.fit_pages(pages)).withColumn("n_chars", F.length("text").cast("long"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and its group among those that differ in four bits or fewer."""
    found = simhash_links.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four main components of every embedding, scaled to unit variance."""
    embeddings = table(spark, tables_dir, "embeddings")
    return whitening.whiten(embeddings, whitening.fit_whitening(embeddings))

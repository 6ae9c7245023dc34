"""Jobs over the corpus tables: each reads ``<folder>/<table>.parquet`` and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    contamination, embedding_links, language, language_model, nearest_vectors, page_wrappers,
    parity_join, piece_counts, secret_scan, source_mixing, target_resampling, token_files,
)
from tidemark.session import new_run_dir


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def hash_fold(column: str, folds: int) -> Column:
    """Fold of a row: crc32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as compressed token files, then report each document as read back from them."""
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_path())
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return parity_join.jaccard_groups(read_table(spark, base_dir, "documents"), ngram=3, similar=90)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that repeat passages of benchmark items, with a digest of the items found."""
    found = contamination.find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language; one hash fold of three is held out of training."""
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", hash_fold("doc_id", 3) == 1)
    return language.predict(docs, language.train(docs.where("not held_out")), keep=["doc_id", "held_out"])


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the pattern matches, and all spans.

    ``spans`` adds to the pattern matches the values that look live (``live``) and those copied between
    sources (``example``).
    """
    found = secret_scan.scan_secrets(read_table(spark, base_dir, "documents"))
    kinds = F.array(*(F.lit(kind) for kind, *_ in secret_scan.KINDS), F.lit("live"), F.lit("example"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(kinds, x["kind"] + 1), x["start"], x["stop"])), ",")

    def placed(name: str, kind: int | None = None) -> Column:
        return F.transform(name, lambda x: F.struct(x["start"].alias("start"), (x["kind"] if kind is None else F.lit(kind)).alias("kind"), x["stop"].alias("stop")))

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == number)).cast("long")

    every = F.array_sort(F.concat(placed("spans"), placed("live", 3), placed("examples", 4)))
    counts = [count(number).alias(f"n_{kind[0]}") for number, kind in enumerate(secret_scan.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(placed("spans")), 256).alias("base_sha256"), listed(every).alias("spans"))


def content_kind(text: str = "text") -> Column:
    """A coarse topic of a text: licence text, table, contact details or prose."""
    return (
        F.when(F.col(text).rlike("(?i)licen[cs]e|copyright"), "legal")
        .when(F.col(text).contains(" | "), "table")
        .when(F.col(text).contains("@"), "contact")
        .otherwise("prose")
    )


def balanced_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight and draw documents so that sources, languages and topics reach flattened shares of characters."""
    dimensions = {"source": F.col("source"), "lang": F.col("lang"), "topic": content_kind()}
    mixed = source_mixing.sample_mixture(read_table(spark, base_dir, "documents"), dimensions, mass=F.char_length("text"))
    return mixed.select("doc_id", "source", "lang", "mix_weight", "mix_probability", "mix_kept")


def document_piece_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and greedy longest-match pieces of every document."""
    return piece_counts.count_tokens(read_table(spark, base_dir, "documents"), tokenizer_path())


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group embeddings of equal label with a cosine of 0.93 or more."""
    return embedding_links.link_embeddings(read_table(spark, base_dir, "embeddings"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document; one hash fold of seven is held out of training."""
    return language_model.score_texts(read_table(spark, base_dir, "documents"), hash_fold("doc_id", 7) == 2)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = page_wrappers.extract_pages(read_table(spark, base_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a twentieth of the documents so that their word sequences resemble the benchmark's."""
    return target_resampling.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth embedding, by cosine."""
    return nearest_vectors.nearest_vectors(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)

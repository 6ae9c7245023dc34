"""From raw documents to token files: the stages that prepare a training corpus, in order.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame. All but the last return the columns
of the documents they got, without those they sort out. ``run`` applies them to ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import contamination, jobs, language, parity_join, source_mixing, token_files
from tidemark.session import new_run_dir

#: How far mixing keeps present shares: 1 keeps them, 0 makes all values equal.
MIX_POWER = 0.9
#: Share of all characters that mixing keeps.
MIX_SHARE = 0.9
ROW = "_document_row"


def numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number of their own each, in stored order, so that repeated and NULL ids stay apart.

    The stored files and their split into tasks settle the numbers; reading them again gives the same ones.
    """
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents without any letter, and fill in missing languages where the prediction is clear.

    The documents that have a language are what is learned from; if none has one, all stay without.
    """
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict(docs, language.train(docs), keep=docs.columns)
    clear = F.when((F.col("lang_pred") != language.UNKNOWN) & ~F.col("ambiguous"), F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce("lang", clear)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles."""
    rows = numbered(docs)
    groups = parity_join.jaccard_groups(rows, ROW, ngram=5, similar=80)
    return rows.join(groups.where(F.col(ROW) != F.col("component_id")).select(ROW), ROW, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents of which benchmark passages make up 5 % or more."""
    rows = numbered(docs)
    found = contamination.find_contamination(rows, jobs.read_table(spark, base_dir, "benchmark"), ROW)
    return rows.join(found.where("contaminated").select(ROW), ROW, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach flattened shares of characters."""
    dimensions = {"source": F.col("source"), "lang": F.col("lang"), "topic": jobs.content_kind()}
    mixed = source_mixing.sample_mixture(docs, dimensions, mass=F.char_length("text"), power=MIX_POWER, share=MIX_SHARE)
    return mixed.where("mix_kept").select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write compressed token files and return each document's ids as read back from them."""
    path = new_run_dir(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, jobs.tokenizer_path())
    return token_files.read_token_files(spark, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language ID", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back before the next stage."""
    folder = new_run_dir(spark, "corpus")
    docs = jobs.read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

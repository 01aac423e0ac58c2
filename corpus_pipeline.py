"""A training corpus from raw documents, in five steps.

Each step takes the session, the documents that the previous one kept and the
folder of the tables, and returns a DataFrame; ``run`` writes every step's
result to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.llm import decontamination, exact_dedup, language_id, near_duplicates, queries
from fieldpulse.llm.storage import stored
from fieldpulse.sources.tables import table_path

LEAST_ITEM_WORDS = 8


def with_language(spark: SparkSession, docs: DataFrame, folder: str, languages: tuple[str, ...] | None = None) -> DataFrame:
    """Drop documents without a letter, which have no language, and fill in the
    language of unlabelled ones. ``languages`` keeps only documents predicted to
    be in one of these. Without any labelled row to learn from, no language is
    filled in."""
    model = language_id.fit(docs.filter(~language_id.held_out()))
    found = docs.withColumn("_found", language_id.prediction("text", model))
    predicted = F.col("_found.lang_pred")
    wanted = ~predicted.eqNullSafe(language_id.UNDETERMINED)
    if languages is not None:
        wanted &= predicted.isin(*languages)
    return found.filter(wanted).withColumn("lang", F.coalesce("lang", predicted)).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every exact text."""
    return exact_dedup.deduplicate(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every class of near copies."""
    return near_duplicates.one_per_class(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item; shorter ones than LEAST_ITEM_WORDS also occur by chance."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return decontamination.remove_contaminated(docs, benchmark, least_words=LEAST_ITEM_WORDS)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the remaining documents, with the byte at which each begins."""
    return queries.encoded_documents(docs)


STAGES = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs

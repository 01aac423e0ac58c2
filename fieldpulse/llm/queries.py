"""The operators applied to the tables of a folder, one function per job.

Each takes a session and the folder that holds ``<table>.parquet`` and returns
the job's whole result. Vocabularies are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.llm import byte_bpe, collocations, decontamination, exact_dedup, language_id, license_scan, line_dedup, near_duplicates, packing, surrogates, token_counts, url_filter
from fieldpulse.session import output_folder
from fieldpulse.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 50256
#: The variable with the secret that surrogates derive from; who knows it can compute them.
SURROGATE_KEY = "SURROGATE_KEY"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _vocabulary() -> bytes:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its class of near copies and its number of links."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def token_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Per row the number of tokens and digests of the ids and of the decoded bytes."""
    return byte_bpe.encode_documents(docs.select("doc_id", "text"), vocabulary, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Ids, source, token ids and byte offsets of ``docs``."""
    return byte_bpe.encode_documents(docs.select("doc_id", "source", "text"), _vocabulary()).drop("text")


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, encoded and decoded again, as digests."""
    return token_digests(_table(spark, folder, "documents"), _vocabulary())


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the edits between them."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.summary(license_scan.find_notices(_table(spark, folder, "documents")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from the rows that are not held out."""
    docs = _table(spark, folder, "documents")
    held_out = language_id.held_out()
    model = language_id.fit(docs.filter(~held_out))
    marked = docs.select(F.struct("doc_id", held_out.alias("held_out")).alias("row"), "text")
    return language_id.identify(marked, model, "row").select("row.*", "lang_pred", "score", "ambiguous")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's url."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.pseudonymise(docs, os.environ[SURROGATE_KEY])


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document, counted in flat token files written from the documents."""
    files = output_folder(spark, "token-files")
    token_counts.write_token_files(_table(spark, folder, "documents"), files, _vocabulary(), END_OF_TEXT)
    return token_counts.count_tokens(spark, files, END_OF_TEXT).select("doc_id", "n_tokens", F.regexp_extract("file", "[^/]+$", 0).alias("file"), "start")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document which row of its exact text stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _vocabulary(), end_id=END_OF_TEXT)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its lines, those dropped because others share them, and a digest of the text that stays."""
    kept = line_dedup.drop_shared_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2,000 fixed phrases of every language."""
    return collocations.phrases(_table(spark, folder, "documents"))

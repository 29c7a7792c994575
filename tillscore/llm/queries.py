"""Run each corpus operator with its production settings on a directory of Parquet tables.

`documents` has doc_id, text, lang, source and n_chars; `pages` has page_id, url and html.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, octet_length

from tillscore.llm import quality, warc
from tillscore.llm.columns import text_or_empty
from tillscore.llm.exact_dedup import find_exact_duplicate_groups
from tillscore.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from tillscore.llm.line_templates import drop_template_lines
from tillscore.llm.mixing import MixtureConfig, plan_mixture, assign_round_robin_weights
from tillscore.llm.pieces import encode_pieces
from tillscore.llm.sharding import assign_shards
from tillscore.llm.simhash import SimHash, near_duplicate_groups
from tillscore.llm.token_counts import count_tokens
from tillscore.llm.vocabulary import resolve_tokenizer_path
from tillscore.llm.warc_files import read_records
from tillscore.storage.workspace import new_scratch_path

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SIMHASH_CONFIG = SimHash(shingle_words=4, max_distance=4)
NUM_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
SOURCE_WEIGHTS = [1, 2, 3]
MIXTURE_CONFIG = MixtureConfig(budget=1.0, max_repeats=3)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out to evaluate accuracy."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_on_training_split(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labelled documents that are not held out."""
    return train_language_model(docs.filter(~is_held_out()))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts_df = count_tokens(
        _texts(spark, sf_dir), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    return counts_df.drop("text").withColumn(
        "over_limit", col("n_tokens") > CONTEXT_TOKENS
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(_texts(spark, sf_dir), SIMHASH_CONFIG)
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove recurring template lines from each document and count the lines removed."""
    return drop_template_lines(_texts(spark, sf_dir))


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to its text."""
    return encode_pieces(
        _texts(spark, sf_dir), resolve_tokenizer_path(TOKENIZER_FILE), verify=True
    ).drop("text")


def shard_placements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and stratifying by source."""
    manifest_df = read_documents(spark, sf_dir).select(
        "doc_id",
        (
            octet_length(text_or_empty("text")).cast("long") + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        crc32(text_or_empty("text")).alias("text_crc32"),
        "source",
    )
    return assign_shards(manifest_df, NUM_SHARDS).select(
        *("doc_id", "size", "text_crc32", lit("rows").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and result under the standard quality policy."""
    ledger_df = quality.build_ledger(read_documents(spark, sf_dir))
    ledger_df = quality.write_ledger(ledger_df, new_scratch_path(spark, "ledger"))
    return quality.apply_policy(ledger_df, quality.STANDARD_POLICY).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "failed_rules", "policy"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out labels."""
    docs = read_documents(spark, sf_dir)
    return identify_language(docs, train_on_training_split(docs)).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC files, then read them back and index the records."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.build_page_captures(spark.read.parquet(f"{sf_dir}/pages.parquet")),
        archive_dir,
    )
    return warc.resolve_revisits(read_records(spark, archive_dir))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mixture."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text", "source")
    plan_df = plan_mixture(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIXTURE_CONFIG
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and flag the document to keep in each group."""
    groups_df = find_exact_duplicate_groups(_texts(spark, sf_dir))
    return groups_df.withColumnRenamed("digest", "text_sha256")


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_documents(spark, sf_dir).select("doc_id", "text")

"""Pipeline that turns raw documents into a mixed and tokenised training corpus.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every
stage except the last preserves the input columns: doc_id, text, lang, source, n_chars and any
others. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tillscore.llm import queries
from tillscore.llm.columns import column
from tillscore.llm.language import has_letter, identify_language
from tillscore.llm.line_templates import TemplateTreeConfig, drop_template_lines
from tillscore.llm.mixing import mix_sources, assign_round_robin_weights
from tillscore.llm.pieces import encode_pieces
from tillscore.llm.simhash import drop_near_duplicates
from tillscore.llm.vocabulary import resolve_tokenizer_path
from tillscore.storage.workspace import materialise


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an ambiguous language, including null texts and texts without letters.

    The model is trained on the documents' own labels. If there are no labels, languages cannot be
    classified, so every text containing a letter is kept. Retained rows are unchanged, including
    duplicates and null values.
    """
    model = queries.train_on_training_split(docs)
    if not model.languages:
        return docs.filter(has_letter(col("text")))
    predictions_df = identify_language(docs.select("text", _pack_row(docs)), model)
    return predictions_df.filter(~col("ambiguous")).select("row.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update n_chars, preserving all rows and null texts.

    Each template is kept in the first document that contains it. Otherwise, a text with many near
    duplicates would be removed from all of them before the next stage could keep one.
    """
    packed_df = docs.select("doc_id", "text", _pack_row(docs.drop("text")))
    cleaned_df = drop_template_lines(packed_df, TemplateTreeConfig(keep_first=True))
    output_cols = {name: col("row")[name] for name in docs.columns}
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    output_cols["n_chars"] = when(col("n_dropped") > 0, text_length).otherwise(
        output_cols["n_chars"]
    )
    output_cols["text"] = col("text")
    return cleaned_df.select(*(expr.alias(name) for name, expr in output_cols.items()))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the lowest ID per group. Texts without words form one group."""
    return drop_near_duplicates(docs, queries.SIMHASH_CONFIG)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows so each source, including null, has its target share of words."""
    return mix_sources(
        docs,
        assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS),
        queries.MIXTURE_CONFIG,
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `ids`, `n_tokens` and `round_trip`, treating null text as empty."""
    return encode_pieces(
        docs, resolve_tokenizer_path(queries.TOKENIZER_FILE), verify=True
    ).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging results as Parquet in shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def _pack_row(docs: DataFrame):
    """Pack the input columns into a struct to avoid name collisions with operator columns."""
    return struct(*map(column, docs.columns)).alias("row")

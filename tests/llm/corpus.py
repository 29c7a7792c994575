"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random
import re

from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    *(
        "key",
        "row",
        "count",
        "size",
        "copies",
        "shard",
        "SLOT",
        "ids",
        "n_tokens",
        "fingerprint",
    ),
    *(
        "digest",
        "content",
        "lines",
        "dropped",
        "n_dropped",
        "score",
        "ambiguous",
        "a.b",
        "c`d",
    ),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words ",
    "\n\nthree short words\n",
    "É é İ ß \u00a0no-break\u2003em\x85next\x1cfile",
    "<s> </s> <unk> <|endoftext|> <0x0A>",
    "mark ▁ inside▁a word ▁",
    "漢字とかなだけの文章です" * 30,
    "🙂\x00\U000f0000 e\u0301",
    "a" * 700,
    "x" + " " * 70 + "y\r\nz;\r\n",
    "12 34 56",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words=60, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def create_documents_df(spark, texts, **columns):
    """Create a documents DataFrame from `texts`, with IDs from 0 unless `doc_id` is given."""
    doc_ids = columns.get("doc_id", range(len(texts)))
    langs = columns.get("lang", ["en"] * len(texts))
    sources = columns.get("source", ["web"] * len(texts))
    lengths = [None if text is None else len(text) for text in texts]
    return spark.createDataFrame(
        list(zip(doc_ids, texts, langs, sources, lengths)), DOCUMENTS_SCHEMA
    )


def create_edge_case_documents(spark):
    """Create a documents DataFrame of edge cases.

    Covers unusual and long texts, nulls in every base column, duplicate rows and IDs, and
    conflicting column names.
    """
    rows = [
        (doc_id, text, "en", "web", 1) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (100, generate_text("long", 120_000), "en", "books", 1),
        *[(101, generate_text("repeated"), "en", "books", 1)] * 2,
        (102, generate_text("first of an id"), None, None, None),
        (102, generate_text("second of an id"), "en", None, 1),
        (None, generate_text("no id"), "en", "web", 1),
        (None, None, None, None, None),
    ]
    extra_cols = [lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    tags_col = create_map(lit("k"), lit(1)).alias("tags")
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).select(
        "*", *extra_cols, tags_col
    )


def uses_python_udf(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))

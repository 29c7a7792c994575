"""Removing boilerplate lines that recur across documents with changing dates, numbers or names.

Lines are parsed like log messages, through a tree of fixed depth (He, Zhu, Zheng and Lyu, "Drain:
an online log parsing approach with fixed depth tree", 2017):

1. Tokens that are plainly values, such as numbers, addresses and paths, become a wildcard.
2. A line's token count and leading tokens lead to its leaf.
3. Within a leaf, a token that is much rarer than the rest of the line becomes a wildcard too.
   What remains is the line's template. Counts decide this, so row order does not matter.
4. Templates that occur in enough different documents are dropped.

Only built-in expressions are used. The steps shuffle hashes, counted before each shuffle. The texts
move at most twice: to have similar lines compared, and to meet the numbers of their lines to drop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillscore.llm.columns import (
    WORD_PATTERN,
    pack_rows,
    row_key,
    text_or_empty,
    unpack_rows,
    word_count,
)
from tillscore.operators.joins import skew_safe_join
from tillscore.storage.workspace import materialise

_WILDCARD = "<*>"
_VALUE_CHARS = "0-9@/"
_LEADING_WORD_PATTERN = rf"^\s*+(?=\S*?\p{{L}})[^\s{_VALUE_CHARS}]++(?!\S)"
_VALUE_PATTERN = rf"(?<!\S)[^\s{_VALUE_CHARS}]*+[{_VALUE_CHARS}]\S*"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """How lines are parsed into templates, and which templates are dropped.

    `depth` leading tokens choose the leaf. At most `variable_share` of a line's tokens may turn
    into wildcards by being rare. A template is dropped from `min_documents` different texts on;
    with `keep_first` it stays in the one with the smallest id.

    A line of over `long_tokens` tokens does not recur by chance, so two texts are enough. Below
    `min_documents` texts it is a shared passage rather than boilerplate, and stays in the first.

    A line of under `short_tokens` tokens may also vary in up to half of them. Short sentences
    agree that far by chance, so such a template is dropped only from `common_documents` texts on.
    """

    depth: int = 2
    variable_share: float = 0.2
    min_documents: int = 5
    keep_first: bool = False
    long_tokens: int = 50
    short_tokens: int = 10
    common_documents: int = 50

    def __post_init__(self):
        if self.depth < 0 or self.min_documents < 2:
            raise ValueError("needs depth >= 0 and min_documents >= 2")
        if not 0 <= self.variable_share < 1:
            raise ValueError("variable_share must be at least 0 and below 1")


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the lines of recurring templates from each text; add `n_lines` and `n_dropped`.

    Lines end at line feeds, and those that stay keep their order and their white space. Blank lines
    always stay. Equal texts count as one document, so copies alone do not erase a text, and they
    come out equal.

    Every input row gives one output row, also if it is repeated or has nulls. A null text stays
    null and has no lines; one that loses all its lines becomes empty. For `keep_first`, null ids
    come last and a hash of the cells breaks ties. Input columns with the new names are replaced.
    """
    texts = docs.select(row_key(docs, id_col), text_or_empty(text_col).alias("text"))
    lines = materialise(_parse(texts, tree), "lines")
    drops = materialise(_find_lines_to_drop(lines, texts, tree), "drops")

    dropped = coalesce("dropped", array().cast("array<int>"))
    rows = pack_rows(docs, id_col).join(drops, "key", "left")
    text = col("row")[text_col]
    rows = rows.select(
        "row", dropped.alias("dropped"), split(text, "\n").alias("lines")
    )
    kept = array_except(sequence(lit(0), array_size("lines") - 1), "dropped")
    cleaned = array_join(transform(kept, lambda number: col("lines")[number]), "\n")
    cells = (cleaned if name == text_col else col("row")[name] for name in docs.columns)
    rows = rows.select(
        struct(*(cell.alias(name) for cell, name in zip(cells, docs.columns))).alias(
            "row"
        ),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        array_size("dropped").cast("long").alias("n_dropped"),
    )
    return unpack_rows(rows, docs, ["n_lines", "n_dropped"])


def _parse(texts: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """One row per line and rule: where the line stands, its `leaf`, `shape` and hashed `chunks`.

    Lines of one template differ in at most `spare` tokens, so of `spare` + 1 chunks one is equal.
    The template recurs if `needed` different texts have it.
    """
    place = ["key", "document", "line_no"]
    texts = texts.withColumn("document", xxhash64("text"))
    lines = texts.select(
        "key", "document", posexplode(split("text", "\n")).alias("line_no", "line")
    ).filter(col("line").rlike(r"\S"))
    lines = lines.select(*place, _tokenize(col("line")).alias("tokens"))

    length = array_size("tokens")
    tail = greatest(length - tree.depth, lit(0)).cast("long")
    lines = lines.select(
        "*", tail.alias("tail"), inline_outer(_build_match_rules(length, tail, tree))
    )

    def chunk(number: Column) -> Column:
        start, stop = (
            (edge * col("tail") / (col("spare") + 1)).cast("int")
            for edge in (number, number + 1)
        )
        return F.hash(number, F.slice("tokens", tree.depth + 1 + start, stop - start))

    return lines.select(
        *place,
        "spare",
        "needed",
        xxhash64("spare", length, F.slice("tokens", 1, tree.depth)).alias("leaf"),
        xxhash64("spare", "tokens").alias("shape"),
        transform(sequence(lit(0), "spare"), chunk).alias("chunks"),
    )


def _tokenize(line: Column) -> Column:
    return regexp_extract_all(_mask_values(line), lit(WORD_PATTERN), 0)


def _mask_values(line: Column) -> Column:
    """A line of mostly values that no word leads, such as a table row, only matches its copies."""
    few_values = 2 * regexp_count(line, lit(_VALUE_PATTERN)) <= word_count(line)
    maskable = line.rlike(f"[{_VALUE_CHARS}]") & (
        line.rlike(_LEADING_WORD_PATTERN) | few_values
    )
    return when(maskable, regexp_replace(line, _VALUE_PATTERN, _WILDCARD)).otherwise(
        line
    )


def _build_match_rules(
    length: Column, tail: Column, tree: TemplateTreeConfig
) -> Column:
    """How many tokens of a line are `spare`, so may vary, and how many texts are then `needed`.

    A short line has a second, looser rule. It is dropped if it recurs under either.
    """

    def rule(spare: Column, needed: Column) -> Column:
        return struct(spare.cast("int").alias("spare"), needed.alias("needed"))

    few = least(floor(length * tree.variable_share + 1e-9), greatest(tail - 1, lit(0)))
    half = least(floor(length / 2), tail)
    strict = rule(few, when(length > tree.long_tokens, 2).otherwise(tree.min_documents))
    loose = rule(half, lit(max(tree.common_documents, tree.min_documents)))
    is_short = (length < tree.short_tokens) & (half > few)
    return when(is_short, array(strict, loose)).otherwise(array(strict))


def _find_lines_to_drop(
    lines: DataFrame, texts: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """The `dropped` line numbers of each `key` that has any."""
    # A template cannot recur more often than its leaf, which rules out most prose at once.
    busy = lines.groupBy("leaf", "needed").count().filter(col("count") >= col("needed"))
    lines = materialise(skew_safe_join(lines, busy, ["leaf"], "left_semi"), "busy")
    lines = skew_safe_join(lines, _assign_templates(lines, texts), ["shape"])
    template = coalesce("template", "shape").alias("template")
    lines = materialise(
        lines.select(template, "needed", "document", "key", "line_no"), "templates"
    )

    first = min_by("document", struct(col("key.id").isNull(), "key")).alias("first")
    recurring = (
        lines.groupBy("template", "needed")
        .agg(count_distinct("document").alias("documents"), first)
        .filter(col("documents") >= col("needed"))
    )
    dropped = skew_safe_join(lines, recurring, ["template"], "inner")
    stays_once = lit(tree.keep_first) | (col("documents") < tree.min_documents)
    dropped = dropped.filter(~stays_once | (col("document") != col("first")))
    return dropped.groupBy("key").agg(collect_set("line_no").alias("dropped"))


def _assign_templates(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """The `template` of each `shape` that shares a chunk with another. The rest match no other.

    A token's support is the number of lines in the leaf with the same token in the same place. The
    `spare` tokens of least support may vary, and do so if they have at most half the support of
    every other token. Equal lines therefore always share a template.
    """
    shapes = lines.groupBy("shape", "leaf", "spare", "chunks").agg(
        count("*").alias("count"),
        F.min("key.cells").alias("cells"),
        min_by("line_no", "key.cells").alias("line_no"),
    )
    shapes = materialise(shapes, "shapes")
    shared = (
        _explode_chunks(shapes)
        .groupBy("leaf", "chunk")
        .count()
        .filter(col("count") > 1)
    )
    shared = materialise(shared.drop("count"), "shared")
    # Lines that share no chunk still add to the supports of those in their leaf that do.
    shapes = skew_safe_join(
        shapes, shared.select("leaf").distinct(), ["leaf"], "left_semi"
    )
    shapes = materialise(_join_line_text(shapes, texts), "compared")
    similar = skew_safe_join(
        _explode_chunks(shapes), shared, ["leaf", "chunk"], "left_semi"
    )
    candidates = shapes.join(similar.select("shape").distinct(), "shape", "left_semi")

    supports = (
        _explode_token_nodes(shapes)
        .groupBy("node")
        .agg(F.sum("count").alias("support"))
    )
    support = coalesce("support", lit(1)).alias("support")
    supported = (
        skew_safe_join(
            _explode_token_nodes(candidates),
            supports.filter(col("support") > 1),
            ["node"],
        )
        .groupBy("shape", "spare")
        .agg(collect_list(struct("node", support)).alias("nodes"))
    )
    # Behind a generator, the supports are sorted once per line instead of once per token.
    least_fixed = explode(array(sort_array("nodes.support")[col("spare")]))
    supported = supported.withColumn("least_fixed", least_fixed)
    fixed = F.filter("nodes", lambda node: 2 * node["support"] > col("least_fixed"))
    return supported.select(
        "shape", xxhash64(sort_array(fixed["node"])).alias("template")
    )


def _explode_chunks(shapes: DataFrame) -> DataFrame:
    return shapes.select("shape", "leaf", explode("chunks").alias("chunk"))


def _join_line_text(shapes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add to each shape the `line` that its `cells` and `line_no` point to."""
    wanted = shapes.groupBy("cells").agg(
        collect_list(struct(*shapes.columns)).alias("wanted")
    )
    texts = (
        texts.select("key.cells", "text")
        .join(wanted, "cells")
        .dropDuplicates(["cells"])
    )
    texts = texts.select("wanted", split("text", "\n").alias("lines"))
    line = col("lines")[col("line_no")].alias("line")
    return texts.select("lines", inline("wanted")).select(*shapes.columns, line)


def _explode_token_nodes(shapes: DataFrame) -> DataFrame:
    """One row per token of each shape. Its `node` is a hash of the leaf, place and token."""
    tokens = shapes.select(
        "*", posexplode(_tokenize(col("line"))).alias("place", "token")
    )
    node = xxhash64("leaf", "place", "token").alias("node")
    return tokens.select("shape", "spare", "count", node)

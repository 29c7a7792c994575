"""Split CSV files of any size into records, using multiple tasks per file.

Files are read as text lines, which keeps them splittable. A first pass finds each file's header
and checks that every line is a complete record, which is nearly always the case. Input splits with
line breaks inside quoted cells take a slow path that reassembles their multiline records. The other
splits of the same file are neither shuffled nor materialised.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    expr,
    lag,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tillscore.functions.csv_text import ends_inside_quotes
from tillscore.operators.joins import skew_safe_join
from tillscore.sources.uploads import file_identity_columns, list_scanned_files
from tillscore.storage.workspace import materialise

_SPLIT = ("uri", "split")


@dataclass(frozen=True)
class CsvScan:
    """CSV files and their records, with `uri` as the join key.

    Attributes:
        files: One row per file, with `header` (null if the file has no records) and the
            truncation flag `is_cut_off`.
        records: One row per data `record`.
    """

    files: DataFrame
    records: DataFrame


def scan_csv_files(spark: SparkSession, path: str, header_mark: str) -> CsvScan:
    """Scan the CSV files at a file path, directory or glob.

    `header_mark` is a substring of every valid header. A header without it is returned as "".
    """
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = raw_df.select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("text"),
    )
    splits_df = _summarise_splits(lines_df, header_mark)
    files_df = _summarise_files(splits_df)
    # If only one line contains the marker, the header can be filtered without knowing its position.
    is_fast_path = ~col("is_cut_off") & (col("marked_records") <= 1)
    lacks_marker = ~col("text").contains(header_mark)
    data_df = lines_df.filter(lacks_marker)

    slow_path_df = files_df.filter(~is_fast_path).select(
        "uri", col("split").alias("header_split")
    )
    if not slow_path_df.isEmpty():
        reassembled_df, states_df = _reassemble_multiline_records(
            lines_df, skew_safe_join(splits_df, slow_path_df, ["uri"], "inner")
        )
        reassembled_files_df = _summarise_files(
            _summarise_splits(reassembled_df, header_mark)
        )
        unchanged_df = skew_safe_join(
            lines_df, states_df.select(*_SPLIT, "is_repaired"), _SPLIT
        ).filter(coalesce(~col("is_repaired"), lacks_marker))
        repaired_df = reassembled_df.join(
            reassembled_files_df, [*_SPLIT, "place"], "left_anti"
        )
        data_df = unchanged_df.drop("is_repaired").unionByName(repaired_df)
        files_df = files_df.filter(is_fast_path).unionByName(reassembled_files_df)

    metadata_df = files_df.select(
        "uri", "header", "is_cut_off", *file_identity_columns(col("uri"))
    )
    return CsvScan(
        list_scanned_files(raw_df).join(
            metadata_df.drop("file_id", "store_id"), "file_path", "left"
        ),
        data_df.filter(_is_non_empty_line()).select(
            "uri", _strip_carriage_return().alias("record")
        ),
    )


def _is_non_empty_line() -> Column:
    return ~col("text").isin("", "\r")


def _strip_carriage_return() -> Column:
    text = col("text")
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _stays_in_quotes() -> Column:
    """Return whether a line that starts inside a quoted cell also ends inside one."""
    return ~col("text").contains('"') | ends_inside_quotes(concat(lit('"'), "text"))


def _summarise_splits(lines_df: DataFrame, header_mark: str) -> DataFrame:
    """Find each split's `first` record and whether any line `opens` or `closes` a quoted cell."""
    header_text = when(
        col("text").contains(header_mark), _strip_carriage_return()
    ).otherwise("")
    # Grouping by the header text keeps aggregation buffers fixed-size, avoiding a sort of all lines.
    per_header_df = lines_df.groupBy(*_SPLIT, header_text.alias("header")).agg(
        F.min(when(_is_non_empty_line(), col("place"))).alias("place"),
        count("*").alias("records"),
        bool_or(ends_inside_quotes(col("text"))).alias("opens"),
        bool_or(~_stays_in_quotes()).alias("closes"),
    )
    record = when(col("place").isNotNull(), struct("split", "place", "header"))
    per_split_df = per_header_df.groupBy(*_SPLIT).agg(
        F.min(record).alias("first"),
        F.sum(when(col("header") != "", col("records")).otherwise(0)).alias(
            "marked_records"
        ),
        bool_or("opens").alias("opens"),
        bool_or("closes").alias("closes"),
    )
    return materialise(per_split_df, "split-outline")


def _summarise_files(splits_df: DataFrame) -> DataFrame:
    """Find each file's first record (position and text) and whether any ends inside quotes."""
    per_file_df = splits_df.groupBy("uri").agg(
        F.min("first").alias("first"),
        F.sum("marked_records").alias("marked_records"),
        bool_or("opens").alias("is_cut_off"),
    )
    return materialise(
        per_file_df.select("uri", "first.*", "marked_records", "is_cut_off"), "outline"
    )


def _reassemble_multiline_records(
    lines_df: DataFrame, summary_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the complete records of splits that need repair, and an `is_repaired` flag per split.

    Whether a line ends inside a quoted cell can depend on all preceding lines. However, each line
    is a state transition that forces, flips or preserves the quote state, and so is any sequence of
    lines. Each split's transition is computed first, then a prefix scan gives each split's initial
    state. A split in which no line opens a quoted cell can at most close one, so its transition is
    derived from its summary alone.

    A truncated file is reduced to a single opening quote.
    """

    def materialise_split_lines(selected_df: DataFrame) -> DataFrame:
        selected_df = materialise(selected_df.select(*_SPLIT), "chosen-splits")
        return materialise(
            _with_quote_transitions(
                skew_safe_join(lines_df, selected_df, _SPLIT, "left_semi")
            ),
            "lines",
        )

    should_materialise = col("opens") | (col("split") == col("header_split"))
    materialised_df = materialise_split_lines(summary_df.filter(should_materialise))
    splits_df = materialise(
        _resolve_split_quote_states(
            materialised_df, summary_df.filter(~should_materialise)
        ),
        "splits",
    )
    continuation_splits_df = splits_df.filter(
        "split_starts_inside AND NOT is_stored AND NOT is_cut_off"
    )
    if not continuation_splits_df.isEmpty():
        materialised_df = materialised_df.unionByName(
            materialise_split_lines(continuation_splits_df)
        )

    def resolve_quote_state(transition_col: str) -> Column:
        unforced_state = col("split_starts_inside") != col(f"{transition_col}.flips")
        return coalesce(
            f"{transition_col}.forced", unforced_state, "split_starts_inside"
        )

    line_states_df = materialised_df.join(
        splits_df.filter("NOT is_cut_off"), list(_SPLIT)
    ).withColumns(
        {
            "starts_inside": resolve_quote_state("before"),
            "ends_inside": resolve_quote_state("after"),
        }
    )
    is_partial = col("starts_inside") | col("ends_inside")
    intra_split_df = materialise(
        _merge_record_fragments(line_states_df.filter(is_partial), _SPLIT), "pieces"
    )
    cross_split_df = _merge_record_fragments(intra_split_df.filter(is_partial), ["uri"])
    truncated_df = splits_df.filter("is_cut_off").withColumns(
        {"place": lit(0), "text": lit('"')}
    )
    record_dfs = (
        line_states_df.filter(~is_partial),
        intra_split_df.filter(~is_partial),
        cross_split_df,
        truncated_df,
    )
    reassembled_df = reduce(
        DataFrame.union, (df.select(*_SPLIT, "place", "text") for df in record_dfs)
    )
    return reassembled_df, splits_df.withColumn(
        "is_repaired", expr("is_stored OR split_starts_inside")
    )


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Add the cumulative quote state transition within the split `before` and `after` each line."""
    from_outside = ends_inside_quotes(col("text"))
    from_inside = _stays_in_quotes()
    line_transition = {
        "forced": when(from_outside == from_inside, from_outside),
        "flips": from_outside & ~from_inside,
    }
    after = struct("forced", "flips")
    return _accumulate_quote_transitions(
        lines_df.withColumns(line_transition), _SPLIT
    ).select(
        *lines_df.columns,
        lag(after).over(_file_order_window(_SPLIT)).alias("before"),
        after.alias("after"),
    )


def _accumulate_quote_transitions(
    transitions_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Replace `forced` and `flips` with the cumulative transition through the current row."""
    running_window = _file_order_window(partition_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    flips = col("flips")
    last_forced_unflipped = F.last(col("forced") != flips, ignorenulls=True).over(
        running_window
    )
    return transitions_df.withColumn(
        "flips", count_if(flips).over(running_window) % 2 == 1
    ).withColumn("forced", last_forced_unflipped != flips)


def _resolve_split_quote_states(
    lines_df: DataFrame, other_splits_df: DataFrame
) -> DataFrame:
    last_lines_df = lines_df.groupBy(*_SPLIT).agg(
        F.max("place").alias("place"),
        max_by("after.forced", "place").alias("forced"),
        max_by("after.flips", "place").alias("flips"),
        lit(True).alias("is_stored"),
    )
    other_transitions_df = other_splits_df.select(
        *_SPLIT,
        lit(0).alias("place"),
        when(col("closes"), False).alias("forced"),
        lit(False).alias("flips"),
        lit(False).alias("is_stored"),
    )
    ends_inside = coalesce("forced", "flips")
    return _accumulate_quote_transitions(
        last_lines_df.unionByName(other_transitions_df), ["uri"]
    ).select(
        *_SPLIT,
        "is_stored",
        lag(ends_inside, 1, False)
        .over(_file_order_window(["uri"]))
        .alias("split_starts_inside"),
        max_by(ends_inside, "split")
        .over(Window.partitionBy("uri"))
        .alias("is_cut_off"),
    )


def _merge_record_fragments(
    fragments_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Concatenate each fragment that ends inside a quoted cell with the rest of its record."""
    preceding_window = _file_order_window(partition_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    fragment = struct("split", "place", "text", "starts_inside", "ends_inside")
    first = element_at("parts", 1)
    last = element_at("parts", -1)
    return (
        fragments_df.withColumn(
            "records_before", count_if(~col("ends_inside")).over(preceding_window)
        )
        .groupBy(*partition_cols, "records_before")
        .agg(sort_array(collect_list(fragment)).alias("parts"))
        .select(
            "uri",
            first["split"].alias("split"),
            first["place"].alias("place"),
            array_join("parts.text", "\n").alias("text"),
            first["starts_inside"].alias("starts_inside"),
            last["ends_inside"].alias("ends_inside"),
        )
    )


def _file_order_window(partition_cols: Sequence[str]) -> WindowSpec:
    order_cols = [
        column for column in ("split", "place") if column not in partition_cols
    ]
    return Window.partitionBy(*partition_cols).orderBy(*order_cols)

"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import configured, collect_sorted_tuples
from tillscore.audits.queries import overlapping_checkouts
from tillscore.operators.filters import aggregate_in_store_if_any, filter_valid_timing
from tillscore.operators.joins import skew_safe_join
from tillscore.operators.similarity import pairs_within_two_edits
from tillscore.plans import queries
from tillscore.sources import queries as sources
from tillscore.sources.landed import LandedTables

SIMULATED_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_speed_report_scans_five_columns_once_without_python_udfs(
    spark, small_dir, plan_of
):
    plan = plan_of(queries.speed_by_staff(spark, small_dir), "formatted")
    scanned_columns = [
        re.findall(r"(\w+):", schema) for schema in re.findall("ReadSchema: (.*)", plan)
    ]
    assert scanned_columns == [
        [
            "transaction_by",
            "transaction_time",
            "order_type",
            "order_source",
            "order_method",
        ],
        ["staff_name"],
    ]
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


def test_names_are_normalised_after_aggregation(spark, small_dir, plan_of):
    plan = plan_of(queries.speed_by_staff(spark, small_dir))
    pre_aggregation_plan = plan[plan.index("partial_sum") : plan.index("FileScan")]
    assert "regexp_replace" in plan and "regexp_replace" not in pre_aggregation_plan


def test_scorecard_reads_only_checkpoint_files(spark, small_dir):
    files = queries.peak_scorecard(spark, small_dir).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_filter_does_not_duplicate_parsing_expressions(spark, small_dir, plan_of):
    checkouts_df = LandedTables(spark, small_dir).checkouts.select(
        "seconds", "completed_at"
    )
    assert plan_of(filter_valid_timing(checkouts_df)).count("RLIKE") == plan_of(
        checkouts_df
    ).count("RLIKE")


@pytest.mark.parametrize(
    "query", [sources.ingest_checkout_files, sources.csv_time_columns]
)
def test_csv_is_split_once_without_python_udfs(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert plan.count("regexp_extract_all(file_body") == 1
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations(spark, plan_of, how):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(200_000, numPartitions=8).withColumn("key", skewed_key)
    with configured(spark, SIMULATED_CLUSTER_CONF):
        totals_df = (
            skew_safe_join(df, df.groupBy("key").count(), ["key"], how)
            .groupBy("key")
            .sum()
        )
        assert len(totals_df.collect()) == 1001
        assert "skew=true" in plan_of(totals_df)


def test_deduplication_and_overlap_detection_share_one_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(overlapping_checkouts(spark, small_dir))
    operators = re.findall(
        "Generate stack|HashAggregate|Exchange", plan[plan.index("Window") :]
    )
    assert operators[::-1] == [
        "Exchange",
        "HashAggregate",
        "HashAggregate",
        "Generate stack",
    ]
    assert re.search(r"hashpartitioning\(store_id#\w+, staff#\w+, slot#", plan)


def test_exploded_name_variants_are_not_broadcast(spark, plan_of):
    texts_df = spark.range(3).select(col("id").cast("string").alias("text"))
    assert "SortMergeJoin [remnant" in plan_of(
        pairs_within_two_edits(texts_df, texts_df)
    )


@pytest.mark.parametrize(
    "first_in_store, counted", [(0, 40_000), (39_999, 1), (40_000, 40_000)]
)
def test_in_store_aggregation_avoids_second_full_scan(spark, first_in_store, counted):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(40_000, numPartitions=8).mapInArrow(count_rows, "id long")
    df = df.withColumns({"staff": lit("Ada"), "is_in_store": df.id >= first_in_store})
    totals_df = aggregate_in_store_if_any(
        df, ["staff"], lambda input_df, keys: input_df.groupBy(*keys).count()
    )
    assert collect_sorted_tuples(totals_df) == [("Ada", counted)]
    assert 40_000 <= rows_read.value <= 45_000

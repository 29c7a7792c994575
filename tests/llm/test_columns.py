import re

import pytest
from pyspark.sql.functions import lit

from tests.support import configured
from tillscore.llm.columns import join_rows_by_key, row_key
from tillscore.storage.workspace import materialise


def test_only_identical_rows_share_a_key(spark):
    rows = [
        (1, "a", None),
        (1, None, "a"),
        (1, "a", ""),
        (None, "a", None),
        (1, "a", None),
    ]
    df = spark.createDataFrame(rows, "id long, x string, y string")
    assert df.select(row_key(df, "id")).distinct().count() == 4


@pytest.mark.parametrize("stored", [True, False])
def test_join_shuffles_full_rows_once(spark, capsys, stored):
    df = spark.range(9).withColumn("text", lit("long"))
    df = materialise(df, "rows") if stored else df
    keys_df = materialise(df.select(row_key(df, "id")), "plan")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        join_rows_by_key(df, "id", keys_df).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert len(exchanges) == 2

"""Check queries against their reference SQL on typical, edge-case and empty tables."""

import inspect

import pytest

from tests.support import assert_matches_sql
from tillscore.audits import queries as audits
from tillscore.audits import queries_sql as audits_sql
from tillscore.incremental import queries as incremental
from tillscore.incremental import queries_sql as incremental_sql
from tillscore.insights import queries as insights
from tillscore.insights import queries_sql as insights_sql
from tillscore.models import queries as models
from tillscore.models import queries_sql as models_sql
from tillscore.plans import queries as reports
from tillscore.plans import queries_sql as reports_sql
from tillscore.plans import steps, steps_sql
from tillscore.sources import queries as sources
from tillscore.sources import queries_sql as sources_sql


def pair_with_sql(query_module, sql_module):
    """Map each query function to its `<NAME>_SQL` constant, skipping functions without one."""
    return {
        query: getattr(sql_module, f"{name.upper()}_SQL")
        for name, query in inspect.getmembers(query_module, inspect.isfunction)
        if hasattr(sql_module, f"{name.upper()}_SQL")
    }


QUERIES = {
    **pair_with_sql(sources, sources_sql),
    **pair_with_sql(reports, reports_sql),
    **pair_with_sql(audits, audits_sql),
    **pair_with_sql(insights, insights_sql),
    **pair_with_sql(models, models_sql),
    **pair_with_sql(incremental, incremental_sql),
    sources.ingest_exclusion_files: sources_sql.EXCLUSION_ENTRIES_SQL,
    incremental.fee_ledger_upsert: incremental_sql.FEE_LEDGER_SQL,
    incremental.daily_totals_merge: incremental_sql.DAILY_TOTALS_SQL,
}
STEPS = {
    **pair_with_sql(steps, steps_sql),
    steps.signups_of_everyone: reports_sql.SIGNUPS_OF_EVERYONE_SQL,
    steps.thresholds: reports_sql.THRESHOLDS_SQL,
    steps.reports_without_fees: reports_sql.REPORTS_WITHOUT_FEES_SQL,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query, folder):
    assert_matches_sql(query(spark, folder), folder, QUERIES[query])


@pytest.mark.parametrize("step", STEPS, ids=lambda step: step.__name__)
def test_step_matches_reference_sql(spark, awkward_dir, step):
    assert_matches_sql(step(spark, awkward_dir), awkward_dir, STEPS[step])

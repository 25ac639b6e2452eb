"""Compare each SQL-expressible job with its SQL definition on provided, messy and empty data."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, get_fixture_dir
from tillwise import catalog
from tillwise.plans.report import sql as report_sql

JOBS = catalog.jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if catalog.get_sql_definition(job)]

# Jobs with a free-form markup column. The SQL definition covers all other columns.
MARKUP_JOB_SQL = {
    "kpi_table_html": (report_sql.KPI_TABLE_CELLS_SQL, "html"),
    "manager_messages": (report_sql.MANAGER_MESSAGE_FIELDS_SQL, "body"),
    "board_message": (report_sql.BOARD_MESSAGE_FIELDS_SQL, "body"),
    "message_outbox": (report_sql.OUTBOX_FIELDS_SQL, "body"),
    "one_store_report": (report_sql.ONE_STORE_REPORT_FIELDS_SQL, "body"),
}


@pytest.fixture(params=["given", "messy_chain", "empty_chain"])
def data_dir(request) -> str:
    if request.param == "given":
        return get_fixture_dir("sf0.001")
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, data_dir, name):
    assert_matches_sql(
        JOBS[name](spark, data_dir), catalog.get_sql_definition(JOBS[name]), data_dir
    )


@pytest.mark.parametrize("name", MARKUP_JOB_SQL)
def test_message_fields_match_sql_definition(spark, data_dir, name):
    sql, markup_col = MARKUP_JOB_SQL[name]
    assert_matches_sql(JOBS[name](spark, data_dir).drop(markup_col), sql, data_dir)


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - JOBS_WITH_SQL - MARKUP_JOB_SQL.keys())
)
def test_jobs_without_sql_return_no_rows_for_empty_input(spark, empty_chain, name):
    assert JOBS[name](spark, empty_chain).collect() == []

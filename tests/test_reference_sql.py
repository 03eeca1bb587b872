"""Each job against an independent DuckDB statement over the same tables."""

import pytest

from barrelcast import sql as reference_sql
from barrelcast.plans import batch_jobs, indicators, volume
from tests.oracle import compare, duck

# Jobs with a column whose layout is left open (HTML text); the other columns are compared.
PARTIAL = {
    "indicator_digest_all": (indicators.run_all_digests, "digest"),
    "indicator_alert": (batch_jobs.run_indicator_alert, "digest"),
    "indicator_alert_mail": (batch_jobs.run_indicator_alert_mail, "body"),
}


@pytest.mark.parametrize("name", sorted(PARTIAL))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_except_open_layout(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    job, open_column = PARTIAL[name]
    df = job(spark, tables_dir).drop(open_column)
    ok, message = compare(df, duck(tables_dir), name, reference_sql.partial(name))
    assert ok, message


def test_every_partial_statement_has_a_job():
    assert set(reference_sql.partial_available()) == set(PARTIAL)

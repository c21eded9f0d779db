"""Every ready-made job with reference SQL equals that SQL, on regular and odd tables."""

import pytest

from support import compare
from ticketflow.plans import jobs, stream_jobs
from ticketflow.plans.reference_sql import job_sql

ORDERED = {
    "latest_changes",
    "preview_rows",
    "ingest_history",
    "refresh_history",
    "movies_by_revenue",
    "insights_leaderboard",
    "status_distribution",
    "recent_enriched",
}
# Staged from a previous refresh; covered by test_refresh.py.
STAGED = {"refresh_insights"}
SQL = job_sql()
NAMES = sorted(n for n in SQL if n not in STAGED)


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_sf001(spark, sf001, name):
    assert compare(_job(name)(spark, sf001), sf001, SQL[name], ordered=name in ORDERED) is None


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_odd(spark, odd, name):
    assert compare(_job(name)(spark, odd), odd, SQL[name], ordered=name in ORDERED) is None

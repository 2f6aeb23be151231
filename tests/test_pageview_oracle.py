"""Every page-view job with an exact answer agrees with its reference SQL,
on the regular tables and on the copy with nulls and repeated rows."""

from __future__ import annotations

import pytest

from kestrel.plans import pageviews as jobs
from kestrel.plans.pageview_sql import PAGEVIEW_SQL
from tests.oracle import assert_matches_sql

BATCH_JOBS = sorted(n for n in PAGEVIEW_SQL if not n.startswith("stream_"))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql(spark, mid_dir, name):
    df = getattr(jobs, name)(spark, mid_dir)
    assert_matches_sql(df, PAGEVIEW_SQL[name], mid_dir)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_matches_sql(df, PAGEVIEW_SQL[name], odd_dir)

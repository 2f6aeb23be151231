"""Keyed, match and prediction jobs agree with their reference SQL on the
regular tables and on the copy with nulls and repeated rows."""

from __future__ import annotations

import pytest

from kestrel.plans import keyed, matches, outcomes, predictions
from kestrel.plans.keyed_sql import KEYED_SQL
from kestrel.plans.match_sql import MATCH_SQL
from kestrel.plans.outcome_sql import OUTCOME_SQL
from kestrel.plans.prediction_sql import PREDICTION_SQL
from kestrel.streaming import landing
from tests.oracle import assert_matches_sql

JOBS = {}
JOBS.update({name: (getattr(keyed, name), sql) for name, sql in KEYED_SQL.items()
             if hasattr(keyed, name)})
JOBS.update({name: (getattr(matches, name), sql) for name, sql in MATCH_SQL.items()})
JOBS.update({name: (getattr(predictions, name), sql) for name, sql in PREDICTION_SQL.items()})
JOBS.update({name: (getattr(outcomes, name), sql) for name, sql in OUTCOME_SQL.items()})
JOBS.update({name: (getattr(landing, name), KEYED_SQL[name])
             for name in ("land_topics", "stream_received_offsets", "stream_minute_averages")})


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, mid_dir, name):
    job, sql = JOBS[name]
    assert_matches_sql(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = JOBS[name]
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    from tests.tables import write_table
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name in ("pageview_lines", "keyed_messages", "match_snapshots", "match_messages", "prediction_log"):
        write_table(spark, folder, name, [])
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_empty_tables(spark, empty_tables, name):
    job, sql = JOBS[name]
    assert_matches_sql(job(spark, empty_tables), sql, empty_tables)

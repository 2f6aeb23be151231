"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

from kestrel.plans import pageviews as jobs
from kestrel.plans import predictions as prediction_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_top_k_without_a_full_sort(spark, mid_dir):
    text = plan(jobs.top_projects(spark, mid_dir))
    assert "TakeOrderedAndProject" in text


def test_page_view_jobs_stay_in_the_jvm(spark, mid_dir):
    for name in ("hits_per_project", "top_titles_per_project", "distinct_terms", "largest_pages",
                 "above_average_size", "term_hits", "first_records"):
        text = plan(getattr(jobs, name)(spark, mid_dir))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_scan_reads_only_needed_columns(spark, mid_dir):
    from kestrel.plans import keyed
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan(jobs.hits_per_project(spark, mid_dir))
    assert "ReadSchema: struct<msg_id:bigint,payload:string>" in plan(keyed.key_value_stats(spark, mid_dir))


def test_per_project_top_k_limits_before_the_exchange(spark, mid_dir):
    text = plan(jobs.top_titles_per_project(spark, mid_dir))
    assert "WindowGroupLimit" in text


def test_first_records_limit_rows_per_task(spark, mid_dir):
    text = plan(jobs.first_records(spark, mid_dir))
    assert "WindowGroupLimit" in text


def test_lookup_filters_before_the_aggregation(spark, mid_dir):
    text = optimized(prediction_jobs.lookup_prediction(spark, mid_dir))
    aggregate_at = text.index("Aggregate")
    assert "2500000000024" in text[aggregate_at:]


def _final(df) -> str:
    df.collect()
    return plan(df).split("== Initial Plan ==")[0]


def test_term_counts_use_two_exchanges(spark, mid_dir):
    final = _final(jobs.term_frequencies(spark, mid_dir))
    assert final.count("Exchange hashpartitioning") == 2


def test_language_rollup_shares_the_dedupe_exchange(spark, mid_dir):
    final = _final(jobs.hits_per_language(spark, mid_dir))
    assert "ReusedExchange" in final

"""Page-view jobs on a hand-built hour with known answers, and on damaged lines."""

from __future__ import annotations

import pytest

from kestrel.operators import pageviews as pv
from kestrel.plans import pageviews as jobs
from kestrel.plans.pageview_sql import PAGEVIEW_SQL
from tests.oracle import assert_matches_sql, normalized
from tests.tables import lines_table

HOUR = [
    "en The_Cat 5 100",
    "en Theory_of_cats 1 5000000000",
    "de The_Cat 7 5000000000",
    "fr Café_(Paris) 7 40",
    "en.b the_cat 1 60",
    "ru Москва 2 0",
    "en Cat_-_dog 1 300",
    "de Fourteen_chars 3 500",
]

# Damaged lines, made up for the test, each next to the rule it breaks.
DAMAGED = [
    "",                                       # empty
    "en Only_three 4",                        # too few fields
    "en Five_fields 1 20 extra",              # extra field: valid, ignored
    "en Bad_size 1 12kB",                     # non-numeric size
    "en  Double_space 1 20",                  # double space: empty title, hits shift to text
    'en "Quoted_title 2 30',                  # quote kept in the title
    "en Carriage 1 20\r",                     # trailing carriage return
    "en Huge 1 9223372036854775807",          # largest bigint: valid
    "en Too_huge 1 9223372036854775808",      # overflow
    "en Twenty 1 00000000000000000001",       # 20 digits
    "en Signed +1 20",                        # sign not allowed
    "EN Case 1 20",                           # other project than en
    "de Thexyz 1 250",                        # prefix without underscore
    " en Leading 1 2",                        # leading blank shifts fields
    "en x NaN 5",                             # bad hits
]


@pytest.fixture(scope="module")
def hour_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hour"))
    lines_table(spark, folder, HOUR, copies=(2,))
    return folder


@pytest.fixture(scope="module")
def damaged_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("damaged"))
    lines_table(spark, folder, HOUR + DAMAGED, copies=(1, 9, 10))
    return folder


def ids(df):
    return sorted(r.line_id for r in df.collect())


def test_counts_and_sizes(spark, hour_dir):
    assert jobs.record_count(spark, hour_dir).first().records == 8
    stats = jobs.page_size_stats(spark, hour_dir).first()
    assert (stats.min_size, stats.max_size, stats.mean_size) == (0, 5000000000, 1250000125.0)
    assert jobs.single_view_share(spark, hour_dir).first().share == 0.375


def test_record_sets(spark, hour_dir):
    assert ids(jobs.largest_pages(spark, hour_dir)) == [1, 2]
    assert ids(jobs.most_popular_largest_pages(spark, hour_dir)) == [2]
    assert ids(jobs.most_popular_largest_pages_as_written(spark, hour_dir)) == [2, 3]
    longest = jobs.longest_titles(spark, hour_dir).collect()
    assert sorted(r.line_id for r in longest) == [1, 7]
    assert {r.title_length for r in longest} == {14}
    assert ids(jobs.above_average_size(spark, hour_dir)) == [1, 2]
    assert ids(jobs.first_records(spark, hour_dir, n=3)) == [0, 1, 2]


def test_projects(spark, hour_dir):
    ranked = [(r.rank, r.project_code, r.total_hits) for r in jobs.top_projects(spark, hour_dir).collect()]
    assert sorted(ranked) == [(1, "de", 10), (2, "en", 7), (3, "fr", 7), (4, "ru", 2), (5, "en.b", 1)]
    ranked = jobs.top_projects(spark, hour_dir, k=2).collect()
    assert [r.project_code for r in sorted(ranked, key=lambda r: r.rank)] == ["de", "en"]


def test_titles_and_terms(spark, hour_dir):
    assert jobs.title_prefix_count(spark, hour_dir).first().prefix_records == 3
    assert jobs.title_prefix_outside_project(spark, hour_dir).first().outside_records == 1
    assert jobs.distinct_terms(spark, hour_dir).first().distinct_terms == 12
    assert jobs.distinct_terms_ascii(spark, hour_dir).first().distinct_terms == 11
    assert [tuple(r) for r in jobs.most_frequent_titles(spark, hour_dir).collect()] == [("The_Cat", 2)]
    assert [tuple(r) for r in jobs.most_frequent_terms(spark, hour_dir).collect()] == [("cat", 4)]


def test_title_terms_keep_empty_pieces(spark, tmp_path):
    folder = str(tmp_path)
    lines_table(spark, folder, ["en _a__B_ 1 1", "en x 1 1"])
    terms = sorted((r.line_id, r.term_index, r.term) for r in jobs.title_terms(spark, folder).collect())
    assert terms == [(0, 0, ""), (0, 1, "a"), (0, 2, ""), (0, 3, "b"), (0, 4, ""), (1, 0, "x")]


def test_quarantine_reasons(spark, damaged_dir):
    reasons = {r.line: r.reason for r in jobs.pageview_quarantine(spark, damaged_dir).collect()}
    assert reasons[""] == "empty"
    assert reasons["en Only_three 4"] == "too_few_fields"
    assert reasons["en Bad_size 1 12kB"] == "bad_size"
    assert reasons["en Carriage 1 20\r"] == "bad_size"
    assert reasons["en Too_huge 1 9223372036854775808"] == "bad_size"
    assert reasons["en Twenty 1 00000000000000000001"] == "bad_size"
    assert reasons["en Signed +1 20"] == "bad_hits"
    assert reasons["en x NaN 5"] == "bad_hits"
    assert reasons["en  Double_space 1 20"] == "bad_hits"
    records = {r.page_title: r for r in jobs.load_pageviews(spark, damaged_dir).collect()}
    assert records["Five_fields"].page_size == 20
    assert records['"Quoted_title'].page_hits == 2
    assert records["Huge"].page_size == 9223372036854775807
    assert reasons[" en Leading 1 2"] == "bad_hits"


def test_every_partition_of_lines(spark, damaged_dir):
    total = jobs.read_lines(spark, damaged_dir).count()
    good = jobs.load_pageviews(spark, damaged_dir).count()
    bad = jobs.pageview_quarantine(spark, damaged_dir).count()
    assert good + bad == total == len(HOUR) + len(DAMAGED)


BATCH_JOBS = sorted(n for n in PAGEVIEW_SQL if not n.startswith("stream_"))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_damaged_hour_matches_sql(spark, damaged_dir, name):
    assert_matches_sql(getattr(jobs, name)(spark, damaged_dir), PAGEVIEW_SQL[name], damaged_dir)


def test_empty_hour(spark, tmp_path):
    folder = str(tmp_path)
    lines_table(spark, folder, [])
    assert jobs.record_count(spark, folder).first().records == 0
    stats = jobs.page_size_stats(spark, folder).first()
    assert (stats.min_size, stats.max_size, stats.mean_size) == (None, None, None)
    assert jobs.single_view_share(spark, folder).first().share is None
    assert jobs.largest_pages(spark, folder).count() == 0
    assert jobs.above_average_size(spark, folder).count() == 0
    assert jobs.most_frequent_titles(spark, folder).count() == 0
    assert jobs.distinct_terms(spark, folder).first().distinct_terms == 0
    assert jobs.title_prefix_count(spark, folder).first().prefix_records == 0


def test_size_equal_to_mean_is_not_above(spark, tmp_path):
    folder = str(tmp_path)
    lines_table(spark, folder, ["a x 1 10", "a y 1 20", "a z 1 30"])
    assert ids(jobs.above_average_size(spark, folder)) == [2]


def test_valid_line_pattern_agrees_with_piece_rules(spark):
    samples = ["a b 1 2", "a b 1 2 ", "a b 01 2", "a b 1 2\r", "a b 1 -2", "a b 1", "a b  1 2",
               "a b 9999999999999999999 1", "a b 1 1e5", "", " ", "a b ١ 2"]
    df = spark.createDataFrame([(i, "f", s) for i, s in enumerate(samples)], "line_id long, source_file string, line string")
    reasons = {r.line: r.reason for r in pv.classify_lines(df).collect()}

    def python_rule(line):
        parts = line.split(" ")
        if len(parts) < 4:
            return False
        def fits(t):
            return t.isascii() and t.isdigit() and 1 <= len(t) <= 19 and int(t) < 2**63
        return fits(parts[2]) and fits(parts[3])

    for s in samples:
        assert (reasons[s] is None) == python_rule(s), s


def test_unique_records_give_the_same_answers(spark, damaged_dir):
    """Operators told the records are unique skip deduplication and agree
    with the default path on raw records."""
    raw = jobs.records(spark, damaged_dir)
    unique = jobs.load_pageviews(spark, damaged_dir)
    for op in (pv.record_count, pv.page_size_stats, pv.hits_per_project, pv.largest_pages,
               pv.above_average_size, pv.first_records, pv.title_frequencies,
               pv.top_titles_per_project, pv.scalar_digest):
        assert normalized(op(raw).collect()) == normalized(op(unique, copies=False).collect()), op


def test_question_report_covers_every_question(spark, hour_dir):
    report = jobs.pageview_question_report(spark, hour_dir).collect()
    assert {r.question for r in report} == set(range(1, 14))
    answers = {}
    for r in sorted(report, key=lambda r: (r.question, r.item, r.answer)):
        answers.setdefault(r.question, []).append(r.answer)
    assert answers[2] == ["records=8"]
    assert answers[3] == ["min_size=0 max_size=5000000000 mean_size=1.250000125E9"]
    assert sorted(answers[4]) == sorted(
        f"line_id={r.line_id} project_code={r.project_code} page_title={r.page_title} "
        f"page_hits={r.page_hits} page_size={r.page_size}"
        for r in jobs.largest_pages(spark, hour_dir).collect())
    assert answers[9][0] == "rank=1 project_code=de total_hits=10"
    assert sorted(answers[12]) == ["distinct_terms=11", "distinct_terms=12"]
    assert sorted(answers[13]) == ["page_title=The_Cat records=2", "term=cat occurrences=4"]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    lines_table(spark, folder, [])
    return folder


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_empty_hour_matches_sql(spark, empty_dir, name):
    assert_matches_sql(getattr(jobs, name)(spark, empty_dir), PAGEVIEW_SQL[name], empty_dir)


def test_unicode_terms_against_python(spark, mid_dir):
    import unicodedata

    def python_terms(title):
        return ["".join(ch for ch in piece if unicodedata.category(ch)[0] in "LN")
                for piece in title.lower().split("_")]

    titles = {r.line_id: r.page_title for r in jobs.load_pageviews(spark, mid_dir).collect()}
    got = {}
    for r in jobs.title_terms(spark, mid_dir).collect():
        got.setdefault(r.line_id, {})[r.term_index] = r.term
    assert got.keys() == titles.keys()
    for line_id, title in titles.items():
        terms = got[line_id]
        assert [terms[i] for i in range(len(terms))] == python_terms(title), title


def test_size_digits_and_languages(spark, tmp_path):
    folder = str(tmp_path)
    lines_table(spark, folder, ["en a 1 0", "en b 2 9", "de.m c 3 10", "EN d 4 5000000000", " e 5 7"])
    digits = {r.size_digits: (r.records, r.total_hits)
              for r in jobs.page_size_histogram(spark, folder).collect()}
    assert digits == {0: (1, 1), 1: (2, 7), 2: (1, 3), 10: (1, 4)}
    languages = {(r.language, r.project_code): r.total_hits
                 for r in jobs.hits_per_language(spark, folder).collect()}
    assert languages[("de", None)] == 3 and languages[("de", "de.m")] == 3
    assert languages[("EN", "EN")] == 4 and languages[("en", None)] == 3
    assert languages[("", "")] == 5
    assert languages[(None, None)] == 15


def test_top_titles_break_ties_by_code_point(spark, tmp_path):
    folder = str(tmp_path)
    lines_table(spark, folder, ["x a 5 1", "x B 5 1", "x c 2 1", "x c 3 1", "x d 1 1", "y z 1 1"])
    ranked = [(r.project_code, r.rank, r.page_title, r.total_hits)
              for r in jobs.top_titles_per_project(spark, folder).collect()]
    assert sorted(ranked) == [("x", 1, "B", 5), ("x", 2, "a", 5), ("x", 3, "c", 5), ("y", 1, "z", 1)]


def test_prefix_rules(spark, tmp_path):
    folder = str(tmp_path)
    lines_table(spark, folder, ["en The_A 1 1", "EN The_B 1 1", "en.b The_C 1 1", "En Theory 1 1",
                                'de "The_D 1 1', "fr the_e 1 1", "it Thexyz 1 1"])
    assert jobs.title_prefix_count(spark, folder).first().prefix_records == 5
    assert jobs.title_prefix_outside_project(spark, folder).first().outside_records == 4


def test_differently_escaped_titles_are_one_article(spark, tmp_path):
    # Titles made up for the test, some with broken escapes.
    titles = ["Caf%C3%A9", "Caf%c3%a9", "Café", "%2541", "100%", "a+b%20c", "%C3", "%C3%EF%BF%BD%A9", "%EF%BF%BD", "%zz%41", "caf%C3%A9"]
    lines_table(spark, str(tmp_path), [f"fr {t} {i + 1} 10" for i, t in enumerate(titles)] + ["de Café 50 10"], copies=(1,))
    found = {(r.project_code, r.article): (r.spellings, r.records, r.total_hits)
             for r in jobs.hits_per_article(spark, str(tmp_path)).collect()}
    assert found == {
        ("fr", "Café"): (3, 3, 6), ("de", "Café"): (1, 1, 50), ("fr", "%41"): (1, 1, 4), ("fr", "100%"): (1, 1, 5),
        ("fr", "a+b c"): (1, 1, 6), ("fr", "%C3"): (1, 1, 7), ("fr", "%C3%EF%BF%BD%A9"): (1, 1, 8),
        ("fr", "\ufffd"): (1, 1, 9), ("fr", "%zzA"): (1, 1, 10), ("fr", "café"): (1, 1, 11)}

"""Page-view jobs over a data folder holding ``pageview_lines.parquet``.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame built
from the raw lines, so Catalyst prunes every job down to the columns it needs.
:func:`load_pageviews` is the ingest job that writes the typed records and the
quarantine once; production runs then point the operators at that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import caching, sketches, spelling
from kestrel.operators import pageviews as pv
from kestrel.operators import terms as tm
from kestrel.schemas import RECORD_COLUMNS
from kestrel.session import work_path
from kestrel.sources.lines import number_lines, read_text_dump
from kestrel.sources.lines import read_lines as _read_raw


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_raw(spark, data_dir)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed records straight from the raw lines (copies not yet removed)."""
    return pv.valid_records(lines(spark, data_dir))


# --------------------------------------------------------------------------
# Ingest
# --------------------------------------------------------------------------

def write_pageview_tables(raw_lines: DataFrame, output: str) -> None:
    """Classify, deduplicate and write the lines in one pass.

    One Parquet table partitioned by ``status``: ``record`` rows carry the
    typed fields (their raw text is dropped), ``quarantine`` rows carry the
    raw line and the reason. Readers select a partition and its columns, so
    the records never read the line text."""
    classified = pv.classify_lines(raw_lines)
    is_record = F.col("reason").isNull()
    out = classified.select(
        "line_id", "source_file",
        F.when(~is_record, F.col("line")).alias("line"),
        *[F.when(is_record, F.col(c)).alias(c) for c in RECORD_COLUMNS[1:]],
        "reason",
        F.when(is_record, F.lit("record")).otherwise(F.lit("quarantine")).alias("status"),
    )
    # Rows are sorted inside each file by project and title: Parquet min/max
    # statistics then let later project filters skip row groups, and the
    # dictionaries of both columns compress better. The sort is local to
    # each task, after the one shuffle that removes copies.
    (out.distinct()
     .sortWithinPartitions("status", "project_code", "page_title")
     .write.mode("overwrite").partitionBy("status").parquet(output))


# Layout of the table written by :func:`write_pageview_tables`.
STORED_LINES = ("line_id bigint, source_file string, line string, project_code string, "
                "page_title string, page_hits bigint, page_size bigint, reason string, status string")


def read_records_table(spark: SparkSession, output: str) -> DataFrame:
    return (spark.read.schema(STORED_LINES).parquet(output)
            .where(F.col("status") == "record").select(*RECORD_COLUMNS))


def read_quarantine_table(spark: SparkSession, output: str) -> DataFrame:
    return (spark.read.schema(STORED_LINES).parquet(output)
            .where(F.col("status") == "quarantine")
            .select("line_id", "source_file", "line", "reason"))


def load_pageviews(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Whole ingest: read the raw lines with their source file, drop chunk
    copies, validate, write the typed records and the quarantine, and return
    the written records."""
    output = output or work_path(spark, "pageviews")
    write_pageview_tables(lines(spark, data_dir), output)
    return read_records_table(spark, output)


# Layout of the table written by :func:`load_text_dump`.
NUMBERED_LINES = ("source_file string, line_number bigint, line string, project_code string, "
                  "page_title string, page_hits bigint, page_size bigint, reason string, status string")


def load_text_dump(spark: SparkSession, paths: str | list[str], output: str) -> DataFrame:
    """Whole ingest from text files: number the lines of every file, validate
    them, and write typed records and quarantined lines to ``output``, by
    ``status``. Returns the records; see :func:`read_dump_quarantine`.

    The parsed lines are stored once before they are numbered, so that however
    the files are cut for reading, each line keeps its place."""
    parsed = pv.classify_lines(read_text_dump(spark, paths), keep=("file_path", "block_start"))
    is_record = F.col("reason").isNull()
    staged = work_path(spark, "parsed-dump")
    parsed.withColumn("line", F.when(~is_record, F.col("line"))).write.mode("overwrite").parquet(staged)
    numbered = number_lines(spark.read.parquet(staged)).withColumn(
        "status", F.when(is_record, F.lit("record")).otherwise(F.lit("quarantine")))
    columns = [field.split()[0] for field in NUMBERED_LINES.split(", ")]
    numbered.select(*columns).write.mode("overwrite").partitionBy("status").parquet(output)
    return (spark.read.schema(NUMBERED_LINES).parquet(output).where(F.col("status") == "record")
            .select("source_file", "line_number", *RECORD_COLUMNS[1:]))


def read_dump_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Invalid lines of a text dump with their file, number, text and reason."""
    return (spark.read.schema(NUMBERED_LINES).parquet(output).where(F.col("status") == "quarantine")
            .select("source_file", "line_number", "line", "reason"))


def dedupe_pageview_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the dump with each line once, in file order, and return it."""
    output = output or work_path(spark, "pageview-lines")
    pv.dedupe_lines(lines(spark, data_dir)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


# --------------------------------------------------------------------------
# Lines, parsing and quality
# --------------------------------------------------------------------------

def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.read_lines_once(lines(spark, data_dir))


def parse_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.parse_pageviews(lines(spark, data_dir))


def cast_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.cast_pageviews(pv.parse_pageviews(lines(spark, data_dir)))


def pageview_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.pageview_quarantine(lines(spark, data_dir))


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.source_file_quality(lines(spark, data_dir))


def malformed_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = lines(spark, data_dir)
    return pv.malformed_line_counts(pv.pageview_quarantine(raw), raw)


# --------------------------------------------------------------------------
# Questions over the records
# --------------------------------------------------------------------------

def first_records(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return pv.first_records(records(spark, data_dir), n)


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.record_count(records(spark, data_dir))


def page_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.page_size_stats(records(spark, data_dir))


def largest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.largest_pages(records(spark, data_dir))


def most_popular_largest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.most_popular_largest_pages(records(spark, data_dir))


def most_popular_largest_pages_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.most_popular_largest_pages_as_written(records(spark, data_dir))


def longest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.longest_titles(records(spark, data_dir))


def above_average_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.above_average_size(records(spark, data_dir))


def above_fixed_size_threshold(spark: SparkSession, data_dir: str, threshold: float = pv.FIXED_SIZE_THRESHOLD) -> DataFrame:
    return pv.above_fixed_size_threshold(records(spark, data_dir), threshold, inclusive=True)


def hits_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.hits_per_project(records(spark, data_dir))


def top_projects(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return pv.top_projects(pv.hits_per_project(records(spark, data_dir)), k)


def top_pages_by_hits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return pv.top_pages_by_hits(records(spark, data_dir), k)


def top_titles_per_project(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return pv.top_titles_per_project(records(spark, data_dir), k)


def project_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.project_size_stats(records(spark, data_dir))


def single_view_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.single_view_share(records(spark, data_dir))


def single_view_share_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.single_view_share_by_project(records(spark, data_dir))


def hits_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.hits_per_language(records(spark, data_dir))


def page_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.page_size_histogram(records(spark, data_dir))


def cache_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return caching.cache_coverage(records(spark, data_dir))


def misspelled_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spelling.misspelled_titles(records(spark, data_dir))


def title_prefix_count(spark: SparkSession, data_dir: str, prefix: str = "The") -> DataFrame:
    return pv.title_prefix_count(records(spark, data_dir), prefix)


def title_prefix_outside_project(spark: SparkSession, data_dir: str, prefix: str = "The", project: str = "en") -> DataFrame:
    return pv.title_prefix_outside_project(records(spark, data_dir), prefix, project)


def title_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.title_frequencies(records(spark, data_dir))


def most_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.most_frequent_titles(pv.title_frequencies(records(spark, data_dir)))


def title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.title_terms(records(spark, data_dir), "unicode")


def distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.distinct_terms(records(spark, data_dir), "unicode")


def distinct_terms_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.distinct_terms(records(spark, data_dir), "ascii")


def most_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.most_frequent_terms(records(spark, data_dir), "unicode")


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.term_frequencies(records(spark, data_dir), "unicode")


def term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.term_hits(records(spark, data_dir), "unicode")


def hits_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.hits_per_article(records(spark, data_dir))


def distinctive_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return tm.distinctive_terms(records(spark, data_dir), k)


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.approx_distinct_terms(records(spark, data_dir))


def approx_page_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_page_size_quantiles(records(spark, data_dir))


def approx_top_titles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return sketches.approx_top_titles(records(spark, data_dir), k)


# --------------------------------------------------------------------------
# Digests
# --------------------------------------------------------------------------

def _scalar_struct(df: DataFrame):
    return df.select(F.struct(*df.columns).alias("s")).scalar()


def pageview_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row combining the scalar answers of the hour.

    Three passes over the lines: one aggregation over the deduplicated
    records for counts, sizes, shares and prefixes; one for the distinct terms
    of both forms; one counting the quarantined lines."""
    raw = lines(spark, data_dir)
    recs = pv.valid_records(raw)
    digest = _scalar_struct(pv.scalar_digest(recs))
    terms = _scalar_struct(tm.distinct_terms_both(recs))
    invalid = pv.pageview_quarantine(raw).agg(F.count("*")).scalar()
    return spark.range(1).select(
        *[digest.getField(c).alias(c) for c in
          ("records", "min_size", "max_size", "mean_size", "single_view_share",
           "the_prefix", "the_prefix_outside_en")],
        terms.getField("unicode").alias("distinct_terms"),
        terms.getField("ascii").alias("distinct_terms_ascii"),
        invalid.alias("invalid_lines"),
    )


def _answer_rows(question: int, df: DataFrame, item: str | None = None) -> DataFrame:
    """Render an answer's rows as text lines ``column=value ...``."""
    text = F.concat_ws(" ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null")))
                              for c in df.columns])
    order = F.col(item).cast("bigint") if item else F.lit(0).cast("bigint")
    return df.select(F.lit(question).alias("question"), order.alias("item"), text.alias("answer"))


def pageview_question_report(spark: SparkSession, data_dir: str, output: str | None = None,
                             show: bool = False) -> DataFrame:
    """Answer the thirteen questions of the hour in one run.

    The raw lines are parsed and written once (:func:`load_pageviews`); every
    answer then reads the typed table. Each answer becomes rows of
    ``(question, item, answer)``; record-set answers keep all their rows.
    With ``show`` the report is printed, question by question."""
    recs = load_pageviews(spark, data_dir, output)
    once = {"copies": False}
    freq = pv.title_frequencies(recs, **once)
    parts = [
        _answer_rows(1, pv.first_records(recs, 15, **once), "line_id"),
        _answer_rows(2, pv.record_count(recs, **once)),
        _answer_rows(3, pv.page_size_stats(recs, **once)),
        _answer_rows(4, pv.largest_pages(recs, **once), "line_id"),
        _answer_rows(5, pv.most_popular_largest_pages(recs, **once), "line_id"),
        _answer_rows(6, pv.longest_titles(recs, **once), "line_id"),
        _answer_rows(7, pv.above_average_size(recs, **once), "line_id"),
        _answer_rows(8, pv.hits_per_project(recs, **once)),
        _answer_rows(9, pv.top_projects(pv.hits_per_project(recs, **once), 10), "rank"),
        _answer_rows(10, pv.title_prefix_count(recs, **once)),
        _answer_rows(10, pv.title_prefix_outside_project(recs, **once)),
        _answer_rows(11, pv.single_view_share(recs, **once)),
        _answer_rows(12, tm.distinct_terms(recs, "unicode")),
        _answer_rows(12, tm.distinct_terms(recs, "ascii")),
        _answer_rows(13, pv.most_frequent_titles(freq)),
        _answer_rows(13, tm.most_frequent_terms(recs, "unicode")),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    if show:
        report.orderBy("question", "item").show(200, truncate=False)
    return report

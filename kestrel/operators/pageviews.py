"""Page-view operators: parsing, validation and the questions asked of an hour.

Input shapes
------------
``lines``   raw dump rows ``line_id, source_file, line``.
``records`` valid typed rows ``line_id, project_code, page_title, page_hits,
            page_size`` (see :func:`valid_records`).

A dump chunk may be read twice, so the same ``line_id`` can occur more than
once, always with identical content. Every operator returns the answer for the
distinct lines, and removes copies where it is cheapest instead of
deduplicating the whole table up front:

* filters and maxima are copy-insensitive, so they run first and only the
  surviving rows are deduplicated;
* counts and sums deduplicate a narrow projection (``line_id`` plus the
  columns they need), so the shuffle never carries unused text;
* distinct counts need no deduplication at all.

Records passed in that are already unique (for example the written records
table of :func:`kestrel.plans.pageviews.load_pageviews`) give the same results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import BIGINT_DIGITS, fail_if, piece, strict_bigint
from kestrel.schemas import RECORD_COLUMNS

# Quarantine reasons, in the order they are tested.
LINE_REASONS = ("empty", "too_few_fields", "bad_hits", "bad_size")

# Default fixed size threshold of the "large pages" filter: the mean page size
# of an earlier hour, kept as a constant so the filter needs no aggregation.
FIXED_SIZE_THRESHOLD = 132239.56957446598


# --------------------------------------------------------------------------
# Parsing and validation
# --------------------------------------------------------------------------

# A valid line: project and title (any text without a space, possibly empty),
# then hits and size as 1 to 19 digits that fit in bigint, then the end of the
# line or a space before ignored extra fields. Matching this one pattern is the
# whole validity test, so valid lines are split once and cast without checks.
VALID_LINE = rf"^[^ ]* [^ ]* {BIGINT_DIGITS} {BIGINT_DIGITS}(?: |\z)"


def _pieces(line: str = "line") -> Column:
    """Split at single spaces; a fifth piece holds the ignored remainder."""
    return F.split(F.col(line), " ", 5)


def _typed_fields(p: Column, valid: Column | None = None) -> list[Column]:
    """Record fields from the pieces; with ``valid``, null unless it holds."""
    fields = {"project_code": piece(p, 0), "page_title": piece(p, 1),
              "page_hits": piece(p, 2).cast("bigint"), "page_size": piece(p, 3).cast("bigint")}
    if valid is None:
        return [c.alias(name) for name, c in fields.items()]
    return [F.when(valid, c).alias(name) for name, c in fields.items()]


def _failure(p: Column) -> Column:
    """First failing rule of an invalid line (evaluated only for those)."""
    return (F.when(F.col("line") == "", F.lit("empty"))
            .when(F.size(p) < 4, F.lit("too_few_fields"))
            .when(strict_bigint(piece(p, 2)).isNull(), F.lit("bad_hits"))
            .otherwise(F.lit("bad_size")))


def classify_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every stored line with its typed fields (null unless valid) and
    ``reason``: null for a valid record, else the first failing rule of
    :data:`LINE_REASONS`. Copies are kept, and so are the columns ``keep``."""
    flagged = lines.select("line_id", "source_file", "line", *keep,
                           F.col("line").rlike(VALID_LINE).alias("_valid"),
                           _pieces().alias("_p"))
    valid, p = F.col("_valid"), F.col("_p")
    return flagged.select("line_id", "source_file", "line", *keep, *_typed_fields(p, valid),
                          F.when(~valid, _failure(p)).alias("reason"))


def parse_pageviews(lines: DataFrame) -> DataFrame:
    """First four space-separated pieces of every line that has at least
    four, verbatim and untyped; one row per ``line_id``."""
    p = _pieces()
    parsed = (lines.where(F.size(p) >= 4)
              .select("line_id", p.alias("_p"))
              .select("line_id",
                      piece("_p", 0).alias("project_code"),
                      piece("_p", 1).alias("page_title"),
                      piece("_p", 2).alias("page_hits_text"),
                      piece("_p", 3).alias("page_size_text")))
    return parsed.distinct()


def cast_pageviews(parsed: DataFrame) -> DataFrame:
    """Type the parsed pieces: hits and size become bigint when they are 1 to
    19 ASCII digits that fit, else null. No row is dropped."""
    return parsed.select(
        "line_id", "project_code", "page_title",
        strict_bigint("page_hits_text").alias("page_hits"),
        strict_bigint("page_size_text").alias("page_size"),
    )


def valid_records(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed rows of the valid lines. Copies of a line are kept; the
    record operators below remove them.

    The validity test is one regular expression over the line, evaluated
    before the single split, so the filter that reaches the scan does not
    repeat the split. ``on_error="drop"`` leaves invalid lines out (see
    :func:`pageview_quarantine`); ``"fail"`` stops the job at the first one."""
    valid = F.col("line").rlike(VALID_LINE)
    if on_error == "fail":
        valid = fail_if(~valid, F.concat(F.lit("invalid page-view line: "), F.col("line")))
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    ok = lines.where(valid).select("line_id", _pieces().alias("_p"))
    return ok.select("line_id", *_typed_fields(F.col("_p")))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``line_id``.

    Copies are identical rows, so a plain ``distinct`` removes them: it groups
    on the row itself (a hash aggregate, no per-column buffers), and filters
    written after it still reach below it."""
    return records.distinct()


def pageview_quarantine(lines: DataFrame) -> DataFrame:
    """Every invalid line once, with the first reason it fails."""
    bad = lines.where(~F.col("line").rlike(VALID_LINE))
    return bad.select("line_id", "source_file", "line",
                      _failure(_pieces()).alias("reason")).distinct()


def malformed_line_counts(quarantine: DataFrame, lines: DataFrame) -> DataFrame:
    """Quarantined lines per reason and their share of all distinct lines."""
    total = lines.agg(F.count_distinct("line_id")).scalar()
    return (quarantine.groupBy("reason")
            .agg(F.count_distinct("line_id").alias("lines"))
            .select("reason", "lines",
                    F.try_divide(F.col("lines").cast("double"), total).alias("share")))


def dedupe_lines(lines: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per ``line_id`` in file order.

    The range exchange both clusters copies for removal and orders the output,
    so the written table keeps the dump order with a single shuffle."""
    ranged = (lines.repartitionByRange(num_partitions, "line_id") if num_partitions
              else lines.repartitionByRange("line_id"))
    return (ranged.select("line_id", "source_file", "line").distinct()
            .sortWithinPartitions("line_id"))


def read_lines_once(lines: DataFrame) -> DataFrame:
    """The dump with each line once and its text untouched, as ``value``."""
    return lines.select("line_id", "source_file", F.col("line").alias("value")).distinct()


# --------------------------------------------------------------------------
# Helpers
# --------------------------------------------------------------------------
#
# Every record operator takes ``copies``: True (the default) when the records
# may repeat a line id, as records parsed straight from the dump do; False for
# records that are already unique, such as the table written by
# ``load_pageviews``, which skips every deduplication shuffle.

def _once(records: DataFrame, *columns: str, copies: bool = True) -> DataFrame:
    """Narrow projection with one row per line (the shuffle carries only the
    listed columns)."""
    rows = records.select("line_id", *columns)
    return rows.distinct() if copies else rows


def _unique(records: DataFrame, copies: bool) -> DataFrame:
    return distinct_records(records) if copies else records


def _lines(records: DataFrame, copies: bool) -> Column:
    return F.count_distinct("line_id") if copies else F.count("*")


def rows_at_max(df: DataFrame, value: Column | str) -> DataFrame:
    """Rows whose ``value`` equals its maximum, keeping every tie.

    The maximum is a scalar subquery (a partial max per task and one final
    row), so no rows gather in one task; ``limit(1)`` or a global window
    would either drop ties or funnel the table through one partition."""
    v = F.col(value) if isinstance(value, str) else value
    top = df.agg(F.max(v)).scalar()
    return df.where(v == top)


def _ranked_top(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``rank``.

    The limit plans as a per-task top-k merged on one task (no full sort);
    the rank is then numbered over at most ``k`` rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# --------------------------------------------------------------------------
# Counting and statistics
# --------------------------------------------------------------------------

def record_count(records: DataFrame, copies: bool = True) -> DataFrame:
    return records.agg(_lines(records, copies).alias("records"))


def page_size_stats(records: DataFrame, copies: bool = True) -> DataFrame:
    """Minimum, maximum and mean page size (mean as double; all null when
    there are no records)."""
    sizes = _once(records, "page_size", copies=copies)
    return sizes.agg(F.min("page_size").alias("min_size"),
                     F.max("page_size").alias("max_size"),
                     F.avg("page_size").alias("mean_size"))


def single_view_share(records: DataFrame, copies: bool = True) -> DataFrame:
    hits = _once(records, "page_hits", copies=copies)
    return hits.agg(F.try_divide(F.count_if(F.col("page_hits") == 1).cast("double"),
                                 F.count("*")).alias("share"))


def title_prefix_count(records: DataFrame, prefix: str = "The", copies: bool = True) -> DataFrame:
    """Records whose title starts with ``prefix`` (case-sensitive). The
    filter runs first, so only matching lines are deduplicated."""
    hit = records.where(F.col("page_title").startswith(prefix))
    return hit.agg(_lines(hit, copies).alias("prefix_records"))


def title_prefix_outside_project(records: DataFrame, prefix: str = "The",
                                 project: str = "en", copies: bool = True) -> DataFrame:
    """Records whose title starts with ``prefix`` and whose project code is
    not exactly ``project``."""
    hit = records.where(F.col("page_title").startswith(prefix)
                        & (F.col("project_code") != project))
    return hit.agg(_lines(hit, copies).alias("outside_records"))


def scalar_digest(records: DataFrame, prefix: str = "The", project: str = "en",
                  copies: bool = True) -> DataFrame:
    """Record count, size statistics, single-view share and the two prefix
    counts in one aggregation over one deduplicated projection."""
    rows = _once(records, "project_code", "page_title", "page_hits", "page_size", copies=copies)
    prefixed = F.col("page_title").startswith(prefix)
    return rows.agg(
        F.count("*").alias("records"),
        F.min("page_size").alias("min_size"),
        F.max("page_size").alias("max_size"),
        F.avg("page_size").alias("mean_size"),
        F.try_divide(F.count_if(F.col("page_hits") == 1).cast("double"), F.count("*")).alias("single_view_share"),
        F.count_if(prefixed).alias("the_prefix"),
        F.count_if(prefixed & (F.col("project_code") != project)).alias("the_prefix_outside_en"),
    )


def hits_per_project(records: DataFrame, copies: bool = True) -> DataFrame:
    """Total hits per exact project code. Partial sums are taken in every
    task before the exchange, so a project holding a large share of the
    lines does not overload one task."""
    rows = _once(records, "project_code", "page_hits", copies=copies)
    return rows.groupBy("project_code").agg(F.sum("page_hits").alias("total_hits"))


def top_projects(project_hits: DataFrame, k: int = 10) -> DataFrame:
    ranked = _ranked_top(project_hits, k, [F.desc("total_hits"), F.asc("project_code")])
    return ranked.select("rank", "project_code", "total_hits")


def top_pages_by_hits(records: DataFrame, k: int = 10, copies: bool = True) -> DataFrame:
    """The ``k`` (project, title) pages with the most hits."""
    rows = _once(records, "project_code", "page_title", "page_hits", copies=copies)
    pages = rows.groupBy("project_code", "page_title").agg(F.sum("page_hits").alias("total_hits"))
    ranked = _ranked_top(pages, k, [F.desc("total_hits"), F.asc("project_code"),
                                    F.asc("page_title")])
    return ranked.select("rank", "project_code", "page_title", "total_hits")


def top_titles_per_project(records: DataFrame, k: int = 3, copies: bool = True) -> DataFrame:
    """The ``k`` most viewed titles of every project.

    The rank filter lets Spark keep only the top ``k`` rows of each project in
    every task before the exchange (a partial window group limit), so even a
    project with most of the titles sends only ``k`` rows per task."""
    rows = _once(records, "project_code", "page_title", "page_hits", copies=copies)
    titles = rows.groupBy("project_code", "page_title").agg(F.sum("page_hits").alias("total_hits"))
    w = Window.partitionBy("project_code").orderBy(F.desc("total_hits"), F.asc("page_title"))
    return (titles.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("project_code", "rank", "page_title", "total_hits"))


def project_size_stats(records: DataFrame, copies: bool = True) -> DataFrame:
    rows = _once(records, "project_code", "page_hits", "page_size", copies=copies)
    return rows.groupBy("project_code").agg(
        F.count("*").alias("records"),
        F.sum("page_hits").alias("total_hits"),
        F.min("page_size").alias("min_size"),
        F.max("page_size").alias("max_size"),
        F.avg("page_size").alias("mean_size"),
    )


def single_view_share_by_project(records: DataFrame, copies: bool = True) -> DataFrame:
    rows = _once(records, "project_code", "page_hits", copies=copies)
    counts = rows.groupBy("project_code").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("page_hits") == 1).alias("single_view_records"))
    return counts.withColumn(
        "share", F.col("single_view_records").cast("double") / F.col("records"))


def language_of(project_code: Column | str) -> Column:
    """Project code up to its first dot (``de.m`` is ``de``), case kept."""
    c = F.col(project_code) if isinstance(project_code, str) else project_code
    return F.substring_index(c, ".", 1)


def hits_per_language(records: DataFrame, copies: bool = True) -> DataFrame:
    """Hits per (language, project), per language and in total (a rollup).

    The hour is first summed by project, so that the rollup multiplies one row
    per project and not the records. The grand total comes from a global
    aggregation over the same sums (the exchange is shared), so it is present
    even for an empty hour, as a total of null."""
    rows = hits_per_project(records, copies).withColumn("language", language_of("project_code"))
    levels = (rows.rollup("language", "project_code")
              .agg(F.sum("total_hits").alias("total_hits"), F.grouping_id().alias("_level"))
              .where(F.col("_level") < 3)
              .select("language", "project_code", "total_hits"))
    total = rows.agg(F.lit(None).cast("string").alias("language"),
                     F.lit(None).cast("string").alias("project_code"),
                     F.sum("total_hits").alias("total_hits"))
    return levels.unionByName(total)


def page_size_histogram(records: DataFrame, copies: bool = True) -> DataFrame:
    """Records and hits by number of decimal digits of the size (0 for 0)."""
    rows = _once(records, "page_hits", "page_size", copies=copies)
    digits = F.when(F.col("page_size") == 0, F.lit(0)).otherwise(
        F.length(F.col("page_size").cast("string"))).cast("int")
    return (rows.groupBy(digits.alias("size_digits"))
            .agg(F.count("*").alias("records"), F.sum("page_hits").alias("total_hits")))


# --------------------------------------------------------------------------
# Record sets
# --------------------------------------------------------------------------

def first_records(records: DataFrame, n: int = 15, copies: bool = True) -> DataFrame:
    """The first ``n`` records in dump order.

    The ``n``-th line id is found from the ids alone: ``dense_rank`` gives copies
    of a line the same rank, and every task keeps only its first ``n`` ids. Whole
    rows are read only up to that id. Unique records need no ranks: an ordered
    limit keeps a top-``n`` heap per task."""
    if not copies:
        return records.select(*RECORD_COLUMNS).orderBy("line_id").limit(n)
    ranked = records.select("line_id", F.dense_rank().over(Window.orderBy("line_id")).alias("_r"))
    last = ranked.where(F.col("_r") <= n).agg(F.max("line_id")).scalar()
    return _unique(records.where(F.col("line_id") <= last).select(*RECORD_COLUMNS), copies)


def largest_pages(records: DataFrame, copies: bool = True) -> DataFrame:
    return _unique(rows_at_max(records, "page_size"), copies).select(*RECORD_COLUMNS)


def _largest_then_hits(records: DataFrame) -> Column:
    """Scalar (S, H): the largest size and the most hits among pages of that size."""
    return records.agg(F.max(F.struct("page_size", "page_hits")).alias("m")).scalar()


def most_popular_largest_pages(records: DataFrame, copies: bool = True) -> DataFrame:
    """Among the records of the largest size, those with the most hits."""
    top = _largest_then_hits(records)
    hit = records.where((F.col("page_size") == top.getField("page_size"))
                        & (F.col("page_hits") == top.getField("page_hits")))
    return _unique(hit, copies).select(*RECORD_COLUMNS)


def most_popular_largest_pages_as_written(records: DataFrame, copies: bool = True) -> DataFrame:
    """Every record, of any size, whose hits equal the top hit count among
    the largest pages, whatever their size."""
    top = _largest_then_hits(records)
    hit = records.where(F.col("page_hits") == top.getField("page_hits"))
    return _unique(hit, copies).select(*RECORD_COLUMNS)


def longest_titles(records: DataFrame, copies: bool = True) -> DataFrame:
    """Records whose title has the most code points, ties kept."""
    with_len = records.withColumn("title_length", F.length("page_title").cast("int"))
    return _unique(rows_at_max(with_len, "title_length"), copies).select(
        *RECORD_COLUMNS, "title_length")


def above_average_size(records: DataFrame, copies: bool = True) -> DataFrame:
    """Records strictly larger than the mean size.

    The comparison is exact: ``size * n > total`` in 38-digit decimals, so a
    size equal to the mean is excluded even where a double would round."""
    sizes = _once(records, "page_size", copies=copies)
    stats = sizes.agg(F.struct(
        F.sum(F.col("page_size").cast("decimal(38,0)")).alias("total"),
        F.count("*").cast("decimal(20,0)").alias("n")).alias("s")).scalar()
    scaled = F.col("page_size").cast("decimal(20,0)") * stats.getField("n")
    return _unique(records.where(scaled > stats.getField("total")), copies).select(*RECORD_COLUMNS)


def above_fixed_size_threshold(records: DataFrame, threshold: float = FIXED_SIZE_THRESHOLD,
                               inclusive: bool = True, copies: bool = True) -> DataFrame:
    """Records whose size is at least (or above) a fixed threshold, compared
    exactly against integer sizes."""
    cond = (F.col("page_size") >= math.ceil(threshold) if inclusive
            else F.col("page_size") > math.floor(threshold))
    return _unique(records.where(cond), copies).select(*RECORD_COLUMNS)


# --------------------------------------------------------------------------
# Titles
# --------------------------------------------------------------------------

def title_frequencies(records: DataFrame, copies: bool = True) -> DataFrame:
    """Records per exact title across all projects (not weighted by hits)."""
    rows = _once(records, "page_title", copies=copies)
    return rows.groupBy("page_title").agg(F.count("*").alias("records"))


def decoded_title(title: str = "page_title") -> Column:
    """A title with each ``%`` and two hexadecimal digits replaced by the byte
    they name, once; unchanged if the bytes are not valid UTF-8.

    URL decoding also turns ``+`` into a blank and stops at a stray ``%``, so
    both are escaped first. It puts U+FFFD for invalid bytes; a title's own
    ones are hidden before looking for that."""
    def decode(text: Column) -> Column:
        stray = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
        return F.try_url_decode(F.replace(stray, F.lit("+"), F.lit("%2B")))

    own = F.regexp_replace(title, "(?i)%EF%BF%BD|�", "x")
    decodable = F.contains(F.col(title), F.lit("%")) & ~F.contains(decode(own), F.lit("�"))
    return F.when(decodable, decode(F.col(title))).otherwise(F.col(title))


def hits_per_article(records: DataFrame, copies: bool = True) -> DataFrame:
    """Records and hits per project and decoded title, so that differently
    escaped spellings of one article count together.

    Records are summed by title first: each title is decoded once."""
    rows = _once(records, "project_code", "page_title", "page_hits", copies=copies)
    titles = rows.groupBy("project_code", "page_title").agg(
        F.count("*").alias("records"), F.sum("page_hits").alias("total_hits"))
    return (titles.groupBy("project_code", decoded_title().alias("article"))
            .agg(F.count("*").alias("spellings"), F.sum("records").alias("records"),
                 F.sum("total_hits").alias("total_hits")))


def most_frequent_titles(frequencies: DataFrame) -> DataFrame:
    return rows_at_max(frequencies, "records").select("page_title", "records")


# --------------------------------------------------------------------------
# Dump quality
# --------------------------------------------------------------------------

def source_file_quality(lines: DataFrame) -> DataFrame:
    """Per dump chunk: stored rows, distinct lines, rows stored again by a
    chunk read twice, invalid lines and their share of the chunk's lines.

    Lines are first reduced per (chunk, line id), which also collapses the
    copies, then summed per chunk, so no chunk's lines meet in one task."""
    per_line = (lines.select("source_file", "line_id",
                             (~F.col("line").rlike(VALID_LINE)).cast("int").alias("_bad"))
                .groupBy("source_file", "line_id")
                .agg(F.count("*").alias("_stored"), F.max("_bad").alias("_bad")))
    return (per_line.groupBy("source_file")
            .agg(F.sum("_stored").alias("stored_rows"),
                 F.count("*").alias("distinct_lines"),
                 F.sum("_bad").alias("invalid_lines"))
            .select("source_file", "stored_rows", "distinct_lines",
                    (F.col("stored_rows") - F.col("distinct_lines")).alias("repeated_rows"),
                    "invalid_lines",
                    (F.col("invalid_lines") / F.col("distinct_lines")).alias("invalid_share")))

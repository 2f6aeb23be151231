"""Reference SQL (DuckDB dialect) for the page-view jobs.

Each constant states, over the raw ``pageview_lines`` table, what one job of
:mod:`kestrel.plans.pageviews` returns. The tests run them in DuckDB and
compare with the Spark results.
"""

# Distinct lines, split at single spaces, typed and classified.
PAGEVIEW_CLASSIFIED_CTE = r"""
WITH lines AS (
  SELECT DISTINCT line_id, source_file, line FROM pageview_lines
), split AS (
  SELECT line_id, source_file, line, string_split(line, ' ') AS p FROM lines
), classified AS (
  SELECT line_id, source_file, line, p,
         p[1] AS project_code,
         p[2] AS page_title,
         CASE WHEN regexp_full_match(p[3], '[0-9]{1,19}') THEN TRY_CAST(p[3] AS BIGINT) END AS page_hits,
         CASE WHEN regexp_full_match(p[4], '[0-9]{1,19}') THEN TRY_CAST(p[4] AS BIGINT) END AS page_size,
         len(p) AS n
  FROM split
), judged AS (
  SELECT *, CASE WHEN line = '' THEN 'empty'
                 WHEN n < 4 THEN 'too_few_fields'
                 WHEN page_hits IS NULL THEN 'bad_hits'
                 WHEN page_size IS NULL THEN 'bad_size' END AS reason
  FROM classified
), records AS (
  SELECT line_id, project_code, page_title, page_hits, page_size
  FROM judged WHERE reason IS NULL
)
"""

# Records with their line's number within its file, invalid lines counted too.
NUMBERED_RECORDS_SQL = PAGEVIEW_CLASSIFIED_CTE + """
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_id) AS line_number FROM judged
)
SELECT source_file, line_number, project_code, page_title, page_hits, page_size
FROM numbered WHERE reason IS NULL
"""

# Unicode-form title terms of the records.
PAGEVIEW_TERMS_CTE = PAGEVIEW_CLASSIFIED_CTE + r"""
, title_arrays AS (
  SELECT line_id, page_hits, string_split(lower(page_title), '_') AS arr FROM records
), term_rows AS (
  SELECT line_id, page_hits, arr, unnest(generate_series(1, len(arr))) AS i FROM title_arrays
), terms AS (
  SELECT line_id, page_hits, CAST(i - 1 AS INTEGER) AS term_index,
         regexp_replace(arr[i], '[^\p{L}\p{N}]', '', 'g') AS term
  FROM term_rows
)
"""

READ_LINES_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT line_id, source_file, line AS value FROM lines
"""

DEDUPED_LINES_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT line_id, source_file, line FROM lines
"""

PARSED_PAGEVIEWS_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT line_id, p[1] AS project_code, p[2] AS page_title,
       p[3] AS page_hits_text, p[4] AS page_size_text
FROM split WHERE len(p) >= 4
"""

CAST_PAGEVIEWS_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT line_id, project_code, page_title, page_hits, page_size FROM classified WHERE n >= 4
"""

PAGEVIEW_RECORDS_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT * FROM records
"""

PAGEVIEW_QUARANTINE_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT line_id, source_file, line, reason FROM judged WHERE reason IS NOT NULL
"""

MALFORMED_LINE_COUNTS_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT reason, count(*) AS lines,
       count(*) / (SELECT count(*) FROM lines) AS share
FROM judged WHERE reason IS NOT NULL GROUP BY reason
"""

FIRST_RECORDS_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT * FROM records ORDER BY line_id LIMIT 15
"""

RECORD_COUNT_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT count(*) AS records FROM records
"""

PAGE_SIZE_STATS_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT min(page_size) AS min_size, max(page_size) AS max_size,
       avg(page_size) AS mean_size FROM records
"""

LARGEST_PAGES_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT * FROM records WHERE page_size = (SELECT max(page_size) FROM records)
"""

_LARGEST_HITS = """
(SELECT max(page_hits) FROM records WHERE page_size = (SELECT max(page_size) FROM records))
"""

MOST_POPULAR_LARGEST_PAGES_SQL = PAGEVIEW_CLASSIFIED_CTE + f"""
SELECT * FROM records
WHERE page_size = (SELECT max(page_size) FROM records) AND page_hits = {_LARGEST_HITS}
"""

MOST_POPULAR_LARGEST_PAGES_AS_WRITTEN_SQL = PAGEVIEW_CLASSIFIED_CTE + f"""
SELECT * FROM records WHERE page_hits = {_LARGEST_HITS}
"""

LONGEST_TITLES_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT *, CAST(length(page_title) AS INTEGER) AS title_length FROM records
WHERE length(page_title) = (SELECT max(length(page_title)) FROM records)
"""

ABOVE_AVERAGE_SIZE_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT * FROM records
WHERE CAST(page_size AS HUGEINT) * (SELECT count(*) FROM records) > (SELECT sum(page_size) FROM records)
"""

ABOVE_FIXED_SIZE_THRESHOLD_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT * FROM records WHERE page_size >= 132239.56957446598
"""

HITS_PER_PROJECT_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT project_code, CAST(sum(page_hits) AS BIGINT) AS total_hits FROM records GROUP BY project_code
"""

TOP_PROJECTS_SQL = PAGEVIEW_CLASSIFIED_CTE + """
, totals AS (SELECT project_code, CAST(sum(page_hits) AS BIGINT) AS total_hits
             FROM records GROUP BY project_code)
SELECT CAST(row_number() OVER (ORDER BY total_hits DESC, project_code) AS INTEGER) AS rank,
       project_code, total_hits
FROM totals ORDER BY total_hits DESC, project_code LIMIT 10
"""

TOP_PAGES_BY_HITS_SQL = PAGEVIEW_CLASSIFIED_CTE + """
, pages AS (SELECT project_code, page_title, CAST(sum(page_hits) AS BIGINT) AS total_hits
            FROM records GROUP BY project_code, page_title)
SELECT CAST(row_number() OVER (ORDER BY total_hits DESC, project_code, page_title) AS INTEGER) AS rank,
       project_code, page_title, total_hits
FROM pages ORDER BY total_hits DESC, project_code, page_title LIMIT 10
"""

TOP_TITLES_PER_PROJECT_SQL = PAGEVIEW_CLASSIFIED_CTE + """
, titles AS (SELECT project_code, page_title, CAST(sum(page_hits) AS BIGINT) AS total_hits
             FROM records GROUP BY project_code, page_title)
SELECT * FROM (
  SELECT project_code,
         CAST(row_number() OVER (PARTITION BY project_code ORDER BY total_hits DESC, page_title) AS INTEGER) AS rank,
         page_title, total_hits
  FROM titles) WHERE rank <= 3
"""

PROJECT_SIZE_STATS_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT project_code, count(*) AS records, CAST(sum(page_hits) AS BIGINT) AS total_hits,
       min(page_size) AS min_size, max(page_size) AS max_size, avg(page_size) AS mean_size
FROM records GROUP BY project_code
"""

SINGLE_VIEW_SHARE_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE page_hits = 1) / count(*) END AS share
FROM records
"""

SINGLE_VIEW_SHARE_BY_PROJECT_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT project_code, count(*) AS records,
       count(*) FILTER (WHERE page_hits = 1) AS single_view_records,
       count(*) FILTER (WHERE page_hits = 1) / count(*) AS share
FROM records GROUP BY project_code
"""

HITS_PER_LANGUAGE_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT split_part(project_code, '.', 1) AS language, project_code,
       CAST(sum(page_hits) AS BIGINT) AS total_hits
FROM records GROUP BY ROLLUP (split_part(project_code, '.', 1), project_code)
"""

PAGE_SIZE_HISTOGRAM_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT CAST(CASE WHEN page_size = 0 THEN 0 ELSE length(CAST(page_size AS VARCHAR)) END AS INTEGER) AS size_digits,
       count(*) AS records, CAST(sum(page_hits) AS BIGINT) AS total_hits
FROM records GROUP BY 1
"""

TITLE_PREFIX_COUNT_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT count(*) AS prefix_records FROM records WHERE starts_with(page_title, 'The')
"""

TITLE_PREFIX_OUTSIDE_PROJECT_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT count(*) AS outside_records FROM records
WHERE starts_with(page_title, 'The') AND project_code <> 'en'
"""

TITLE_FREQUENCIES_SQL = PAGEVIEW_CLASSIFIED_CTE + """
SELECT page_title, count(*) AS records FROM records GROUP BY page_title
"""

MOST_FREQUENT_TITLES_SQL = PAGEVIEW_CLASSIFIED_CTE + """
, freq AS (SELECT page_title, count(*) AS records FROM records GROUP BY page_title)
SELECT * FROM freq WHERE records = (SELECT max(records) FROM freq)
"""

TITLE_TERMS_SQL = PAGEVIEW_TERMS_CTE + """
SELECT line_id, term_index, term FROM terms
"""

DISTINCT_TERMS_SQL = PAGEVIEW_TERMS_CTE + """
SELECT count(DISTINCT term) AS distinct_terms FROM terms
"""

DISTINCT_TERMS_ASCII_SQL = PAGEVIEW_CLASSIFIED_CTE + """
, pieces AS (SELECT unnest(string_split(page_title, '_')) AS piece FROM records)
SELECT count(DISTINCT lower(regexp_replace(piece, '[^A-Za-z0-9_]', '', 'g'))) AS distinct_terms FROM pieces
"""

TERM_FREQUENCIES_SQL = PAGEVIEW_TERMS_CTE + """
SELECT term, count(*) AS occurrences, count(DISTINCT line_id) AS records FROM terms GROUP BY term
"""

TERM_HITS_SQL = PAGEVIEW_TERMS_CTE + """
SELECT term, CAST(sum(page_hits) AS BIGINT) AS total_hits FROM terms GROUP BY term
"""

MOST_FREQUENT_TERMS_SQL = PAGEVIEW_TERMS_CTE + """
, freq AS (SELECT term, count(*) AS occurrences FROM terms GROUP BY term)
SELECT * FROM freq WHERE occurrences = (SELECT max(occurrences) FROM freq)
"""

DISTINCTIVE_TERMS_SQL = PAGEVIEW_TERMS_CTE + """
, counts AS (SELECT project_code, term, count(*) AS occurrences
             FROM terms JOIN records USING (line_id) GROUP BY project_code, term)
, spread AS (SELECT term, count(*) AS projects FROM counts GROUP BY term)
, scored AS (SELECT *, occurrences * ln(((SELECT count(DISTINCT project_code) FROM records) + 1) / (projects + 1)) AS score
             FROM counts JOIN spread USING (term))
SELECT * FROM (
  SELECT project_code,
         CAST(row_number() OVER (PARTITION BY project_code ORDER BY score DESC, term) AS INTEGER) AS rank,
         term, occurrences, projects, score
  FROM scored) WHERE rank <= 10
"""

PAGEVIEW_SUMMARY_SQL = PAGEVIEW_TERMS_CTE + """
SELECT (SELECT count(*) FROM records) AS records,
       (SELECT min(page_size) FROM records) AS min_size,
       (SELECT max(page_size) FROM records) AS max_size,
       (SELECT avg(page_size) FROM records) AS mean_size,
       (SELECT CASE WHEN count(*) = 0 THEN NULL
                    ELSE count(*) FILTER (WHERE page_hits = 1) / count(*) END FROM records) AS single_view_share,
       (SELECT count(*) FROM records WHERE starts_with(page_title, 'The')) AS the_prefix,
       (SELECT count(*) FROM records WHERE starts_with(page_title, 'The') AND project_code <> 'en')
         AS the_prefix_outside_en,
       (SELECT count(DISTINCT term) FROM terms) AS distinct_terms,
       (SELECT count(DISTINCT lower(regexp_replace(piece, '[^A-Za-z0-9_]', '', 'g')))
          FROM (SELECT unnest(string_split(page_title, '_')) AS piece FROM records)) AS distinct_terms_ascii,
       (SELECT count(*) FROM judged WHERE reason IS NOT NULL) AS invalid_lines
"""

SOURCE_FILE_QUALITY_SQL = r"""
WITH per_line AS (
  SELECT source_file, line_id, count(*) AS stored,
         max(CASE WHEN regexp_full_match(line, '[^ ]* [^ ]* [0-9]{1,19} [0-9]{1,19}( .*)?', 's')
                   AND TRY_CAST(string_split(line, ' ')[3] AS BIGINT) IS NOT NULL
                   AND TRY_CAST(string_split(line, ' ')[4] AS BIGINT) IS NOT NULL
                  THEN 0 ELSE 1 END) AS bad
  FROM pageview_lines GROUP BY source_file, line_id
)
SELECT source_file, CAST(sum(stored) AS BIGINT) AS stored_rows, count(*) AS distinct_lines,
       CAST(sum(stored) AS BIGINT) - count(*) AS repeated_rows,
       CAST(sum(bad) AS BIGINT) AS invalid_lines, sum(bad) / count(*) AS invalid_share
FROM per_line GROUP BY source_file
"""

# Pages in the order in which they enter a cache, with running sums.
CACHE_COVERAGE_SQL = PAGEVIEW_CLASSIFIED_CTE + """
, pages AS (
  SELECT project_code, page_title, sum(page_hits) AS hits, max(page_size) AS size FROM records GROUP BY ALL
), filled AS (
  SELECT row_number() OVER entry AS pages, sum(size) OVER entry AS bytes, sum(hits) OVER entry AS hits,
         sum(hits) OVER () AS total
  FROM pages
  WINDOW entry AS (ORDER BY hits DESC, size, project_code, page_title ROWS UNBOUNDED PRECEDING)
)
SELECT share_percent, CAST(coalesce(min(pages), 0) AS BIGINT) AS pages,
       TRY_CAST(coalesce(min(bytes), 0) AS BIGINT) AS cached_bytes, CAST(coalesce(min(hits), 0) AS BIGINT) AS cached_hits
FROM (VALUES (50), (80), (90), (95), (99)) AS shares(share_percent)
LEFT JOIN filled ON total > 0 AND hits * 100 >= total * share_percent
GROUP BY share_percent
"""

# Every page-view job with an exact answer, by job name.
PAGEVIEW_SQL = {
    "read_lines": READ_LINES_SQL,
    "dedupe_pageview_lines": DEDUPED_LINES_SQL,
    "parse_pageviews": PARSED_PAGEVIEWS_SQL,
    "cast_pageviews": CAST_PAGEVIEWS_SQL,
    "load_pageviews": PAGEVIEW_RECORDS_SQL,
    "pageview_quarantine": PAGEVIEW_QUARANTINE_SQL,
    "malformed_line_counts": MALFORMED_LINE_COUNTS_SQL,
    "first_records": FIRST_RECORDS_SQL,
    "record_count": RECORD_COUNT_SQL,
    "page_size_stats": PAGE_SIZE_STATS_SQL,
    "largest_pages": LARGEST_PAGES_SQL,
    "most_popular_largest_pages": MOST_POPULAR_LARGEST_PAGES_SQL,
    "most_popular_largest_pages_as_written": MOST_POPULAR_LARGEST_PAGES_AS_WRITTEN_SQL,
    "longest_titles": LONGEST_TITLES_SQL,
    "above_average_size": ABOVE_AVERAGE_SIZE_SQL,
    "above_fixed_size_threshold": ABOVE_FIXED_SIZE_THRESHOLD_SQL,
    "hits_per_project": HITS_PER_PROJECT_SQL,
    "top_projects": TOP_PROJECTS_SQL,
    "top_pages_by_hits": TOP_PAGES_BY_HITS_SQL,
    "top_titles_per_project": TOP_TITLES_PER_PROJECT_SQL,
    "project_size_stats": PROJECT_SIZE_STATS_SQL,
    "single_view_share": SINGLE_VIEW_SHARE_SQL,
    "single_view_share_by_project": SINGLE_VIEW_SHARE_BY_PROJECT_SQL,
    "hits_per_language": HITS_PER_LANGUAGE_SQL,
    "page_size_histogram": PAGE_SIZE_HISTOGRAM_SQL,
    "title_prefix_count": TITLE_PREFIX_COUNT_SQL,
    "title_prefix_outside_project": TITLE_PREFIX_OUTSIDE_PROJECT_SQL,
    "title_frequencies": TITLE_FREQUENCIES_SQL,
    "most_frequent_titles": MOST_FREQUENT_TITLES_SQL,
    "title_terms": TITLE_TERMS_SQL,
    "distinct_terms": DISTINCT_TERMS_SQL,
    "distinct_terms_ascii": DISTINCT_TERMS_ASCII_SQL,
    "term_frequencies": TERM_FREQUENCIES_SQL,
    "term_hits": TERM_HITS_SQL,
    "most_frequent_terms": MOST_FREQUENT_TERMS_SQL,
    "distinctive_terms": DISTINCTIVE_TERMS_SQL,
    "pageview_summary": PAGEVIEW_SUMMARY_SQL,
    "stream_hits_per_project": HITS_PER_PROJECT_SQL,
    "source_file_quality": SOURCE_FILE_QUALITY_SQL,
    "cache_coverage": CACHE_COVERAGE_SQL,
}

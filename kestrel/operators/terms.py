"""Title terms: titles join words with ``_``.

Two normalisations exist, applied in different step orders:

* Unicode form: lower-case the title, split at every ``_``, then delete every
  character that is not a Unicode letter or number.
* ASCII form: split at every ``_``, delete everything but ASCII letters,
  digits and ``_``, then lower-case. Accented, Cyrillic and CJK text vanish.

Both keep empty pieces (``a__b`` has an empty middle term) and count the empty
term like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import ascii_term, pieces, unicode_term
from kestrel.operators.pageviews import rows_at_max


def _title_pieces(form: str) -> Column:
    """A title's pieces, before the characters that no term has are deleted."""
    if form == "unicode":
        return pieces(F.lower("page_title"), "_")
    if form == "ascii":
        return pieces("page_title", "_")
    raise ValueError(f"unknown term form: {form}")


def _exploded(records: DataFrame, form: str) -> DataFrame:
    exploded = records.select("line_id", "page_hits", F.posexplode(_title_pieces(form)).alias("term_index", "raw"))
    term = unicode_term("raw") if form == "unicode" else ascii_term("raw")
    return exploded.select("line_id", "page_hits", F.col("term_index").cast("int"), term.alias("term"))


def title_terms(records: DataFrame, form: str = "unicode", copies: bool = True) -> DataFrame:
    """One row per term occurrence: ``line_id``, ``term_index``, ``term``.

    Titles are deduplicated by line before exploding, on a narrow projection."""
    titles = records.select("line_id", "page_title", F.lit(None).cast("bigint").alias("page_hits"))
    titles = titles.distinct() if copies else titles
    return _exploded(titles, form).select("line_id", "term_index", "term")


def distinct_terms_both(records: DataFrame) -> DataFrame:
    """Distinct terms of both forms in one pass: ``unicode`` and ``ascii``."""
    titles = records.select("line_id", "page_title", F.lit(None).cast("bigint").alias("page_hits"))
    unicode_terms = _exploded(titles, "unicode").select(F.lit("unicode").alias("form"), "term")
    ascii_terms = _exploded(titles, "ascii").select(F.lit("ascii").alias("form"), "term")
    counts = unicode_terms.unionByName(ascii_terms).groupBy("form").agg(
        F.count_distinct("term").alias("n"))
    return counts.agg(
        F.coalesce(F.max(F.when(F.col("form") == "unicode", F.col("n"))), F.lit(0)).alias("unicode"),
        F.coalesce(F.max(F.when(F.col("form") == "ascii", F.col("n"))), F.lit(0)).alias("ascii"))


def distinct_terms(records: DataFrame, form: str = "unicode") -> DataFrame:
    """Exact number of distinct terms. Copies of a line add no new term, so
    no deduplication of lines is needed; each task pre-aggregates its terms
    before the exchange."""
    terms = _exploded(records.select("line_id", "page_title",
                                     F.lit(None).cast("bigint").alias("page_hits")), form)
    return terms.agg(F.count_distinct("term").alias("distinct_terms"))


def approx_distinct_terms(records: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the Unicode-form distinct terms.

    The estimate is deterministic for the same input and settings; with the
    default ``relative_sd`` of 1 % an error beyond 5 % is a five-sigma event.
    Memory per task is fixed by ``relative_sd``, not by the number of terms."""
    terms = _exploded(records.select("line_id", "page_title",
                                     F.lit(None).cast("bigint").alias("page_hits")), "unicode")
    return terms.agg(F.approx_count_distinct("term", relative_sd).alias("approx_distinct_terms"))


def _term_lines(records: DataFrame, form: str) -> DataFrame:
    """Per (term, line): occurrences within the title and the line's hits.

    A title's terms are counted inside its row. Copies of a line bring the same
    counts, so a maximum per (term, line) removes them."""
    terms = F.transform(_title_pieces(form), unicode_term if form == "unicode" else ascii_term)
    rows = records.select("line_id", "page_hits", terms.alias("terms"))
    counted = rows.select("line_id", "page_hits", "terms", F.explode(F.array_distinct("terms")).alias("term"))
    others = F.size(F.array_remove("terms", F.col("term")))
    return (counted.select("line_id", "term", "page_hits", (F.size("terms") - others).cast("bigint").alias("occurrences"))
            .groupBy("term", "line_id")
            .agg(F.max("occurrences").alias("occurrences"), F.max("page_hits").alias("page_hits")))


def term_frequencies(records: DataFrame, form: str = "unicode") -> DataFrame:
    """Occurrences and distinct records of every term."""
    per_line = _term_lines(records, form)
    return per_line.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("records"))


def term_hits(records: DataFrame, form: str = "unicode") -> DataFrame:
    """Hits attributed to every term: each occurrence adds its record's hits."""
    per_line = _term_lines(records, form)
    return per_line.groupBy("term").agg(
        F.sum(F.col("occurrences") * F.col("page_hits")).alias("total_hits"))


def distinctive_terms(records: DataFrame, k: int = 10, copies: bool = True) -> DataFrame:
    """The ``k`` terms of each project that set it apart from the others.

    A term's score is its occurrences in the project times the logarithm of how
    rare it is among projects; one found in every project scores 0. Titles are
    counted before they are split, and each task keeps only the first ``k``
    terms of a project before the exchange for the ranks."""
    rows = records.select("line_id", "project_code", "page_title")
    rows = rows.distinct() if copies else rows
    titles = rows.groupBy("project_code", "page_title").agg(F.count("*").alias("n"))
    split = titles.select("project_code", "n", F.explode(pieces(F.lower("page_title"), "_")).alias("raw"))
    counts = (split.groupBy("project_code", unicode_term("raw").alias("term"))
              .agg(F.sum("n").alias("occurrences")))
    spread = counts.groupBy("term").agg(F.count("*").alias("projects"))
    total = records.agg(F.count_distinct("project_code")).scalar()
    score = F.col("occurrences") * F.ln((total + 1) / (F.col("projects") + 1))
    best = Window.partitionBy("project_code").orderBy(F.desc("score"), F.asc("term"))
    return (counts.join(spread, "term").withColumn("score", score)
            .withColumn("rank", F.row_number().over(best).cast("int"))
            .where(F.col("rank") <= k)
            .select("project_code", "rank", "term", "occurrences", "projects", "score"))


def most_frequent_terms(records: DataFrame, form: str = "unicode") -> DataFrame:
    """The terms with the most occurrences, ties kept."""
    freq = term_frequencies(records, form).select("term", "occurrences")
    return rows_at_max(freq, "occurrences")

"""Titles that are probably misspellings of a much more viewed one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.pageviews import _once

# Titles hold no blank, so one can stand for "any character here".
ANY = " "
# Titles whose forms one task sorts at a time.
TITLES_PER_TASK = 50_000


def _each_place(first: Column, last: Column, form) -> Column:
    """``form(place)`` for the places ``first`` to ``last`` of a title; none if there are none."""
    places = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, form)


def _without(place: Column, instead: str = "") -> Column:
    """The title with the character at ``place`` replaced."""
    title = F.col("page_title")
    return F.concat(F.substr(title, F.lit(1), place - 1), F.lit(instead), F.substr(title, place + 1))


def _swapped(place: Column) -> Column:
    """The title with the characters at ``place`` and after it swapped."""
    title = F.col("page_title")
    return F.concat(F.substr(title, F.lit(1), place - 1), F.substr(title, place + 1, F.lit(1)),
                    F.substr(title, place, F.lit(1)), F.substr(title, place + 2))


def _halves(titles: DataFrame) -> DataFrame:
    """Each title under the hashes of its halves, with the places ``first`` to ``last`` outside the half.

    A slip leaves one half as it is: what comes before the middle character of
    the shorter title, or what comes after it. So a title stands among titles of
    its own length and longer ones by one (``same``), and among shorter ones by one."""
    title, length = F.col("page_title"), F.length("page_title")

    def half(same: bool, front: bool) -> Column:
        shorter = length if same else length - 1
        before = F.floor(F.greatest(shorter, F.lit(0)) / 2).cast("int")
        size = before if front else F.greatest(shorter - before - 1, F.lit(0))
        text = F.substr(title, F.lit(1), size) if front else F.substr(title, length - size + 1)
        return F.struct(F.xxhash64("project_code", "digits", shorter, F.lit(front), text).alias("half"), F.lit(same).alias("same"),
                        (size + 1 if front else F.lit(1)).alias("first"), (length if front else length - size).alias("last"))

    return titles.select("*", F.inline(F.array(*[half(same, front) for same in (True, False) for front in (True, False)])))


def misspelled_titles(records: DataFrame, shortest: int = 5, times: int = 10, copies: bool = True) -> DataFrame:
    """Titles of ``shortest`` characters or more that are one slip apart from a
    title of their project with ``times`` their hits, and the most viewed such title.

    A slip inserts, deletes or replaces a character, or swaps two neighbouring
    ones. Titles with different digits are different articles, not slips.

    Titles one slip apart have a half in common, so they meet in the task of that
    half, and those without a much more or much less viewed title there are left
    out. They also have a form in common: the longer one without a character is
    the shorter one, both are alike but for one place, or one is the other with
    two characters swapped. The most viewed title of each form is found inside the
    task: forms, many for each title, are never shuffled, and no pairs are made."""
    rows = _once(records, "project_code", "page_title", "page_hits", copies=copies)
    titles = (rows.groupBy("project_code", "page_title").agg(F.sum("page_hits").alias("total_hits"))
              .withColumn("digits", F.regexp_replace("page_title", "[^0-9]", "")))
    tasks = 1 + titles.count() // TITLES_PER_TASK

    def much_more(more: Column, less: Column) -> Column:
        # Divided, not multiplied: large hit totals must not overflow.
        return (more > less) & (F.call_function("div", more, F.lit(times)) >= less)

    hits, length, in_half = F.col("total_hits"), F.length("page_title"), Window.partitionBy("half")
    met = (_halves(titles).repartition(tasks, "half")
           .withColumns({"most": F.max("total_hits").over(in_half), "least": F.min("total_hits").over(in_half)})
           .withColumns({"asks": much_more(F.col("most"), hits) & (length >= shortest), "viewed": much_more(hits, F.col("least"))})
           .where("asks or viewed"))

    def forms(asks: bool, kind: str, texts: Column) -> Column:
        return F.transform(F.array_distinct(texts), lambda text: F.struct(F.lit(asks).alias("asking"), F.lit(kind).alias("kind"), text.alias("form")))

    def each(form, last: Column = F.col("last")) -> Column:
        return _each_place(F.col("first"), last, form)

    whole, shorter, alike = F.array("page_title"), each(lambda place: _without(place)), each(lambda place: _without(place, ANY))
    swapped = each(_swapped, F.least("last", length - 1))
    none = F.expr("filter(array(struct(false as asking, '' as kind, '' as form)), x -> false)")
    asked = F.when(F.col("same"), F.concat(forms(True, "whole", swapped), forms(True, "shorter", whole), forms(True, "alike", alike))).otherwise(forms(True, "whole", shorter))
    known = F.when(F.col("same"), F.concat(forms(False, "whole", whole), forms(False, "alike", alike))).otherwise(forms(False, "shorter", shorter))
    keyed = met.select("half", "project_code", "digits", "page_title", "total_hits",
                       F.inline(F.concat(F.when(F.col("asks"), asked).otherwise(none), F.when(F.col("viewed"), known).otherwise(none))))

    rank = F.struct((-hits).alias("order"), F.col("page_title").alias("likely_title"))
    alike_titles = Window.partitionBy("half", "project_code", "digits", "kind", "form")
    found = keyed.withColumn("likely", F.min(F.when(~F.col("asking"), rank)).over(alike_titles)).where("asking")
    likely_hits = -F.col("likely.order")
    return (found.where(much_more(likely_hits, hits)).groupBy("project_code", "page_title", "total_hits").agg(F.min("likely").alias("likely"))
            .select("project_code", "page_title", "total_hits", "likely.likely_title", likely_hits.alias("likely_hits")))

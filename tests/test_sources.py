"""Readers keep raw input exactly as stored."""

from __future__ import annotations

import os

from kestrel.operators import pageviews as pv
from kestrel.sources.lines import read_text_dump


def test_text_dump_round_trip(spark, scratch):
    # Lines made up for the test, including a carriage return and a blank line.
    lines = ["en The_Cat 5 100", "de Straße 1 2\r", "", "fr x 1", "ru Москва 2 0"]
    path = os.path.join(scratch, "pagecounts-20261104-140000-00000")
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("\n".join(lines) + "\n")
    dump = read_text_dump(spark, path)
    rows = dump.collect()
    assert sorted(r.line for r in rows) == sorted(lines)
    assert {r.source_file for r in rows} == {"pagecounts-20261104-140000-00000"}
    assert len({r.line_id for r in rows}) == len(lines)
    records = {r.page_title for r in pv.distinct_records(pv.valid_records(dump)).collect()}
    assert records == {"The_Cat", "Москва"}
    reasons = {r.line: r.reason for r in pv.pageview_quarantine(dump).collect()}
    assert reasons == {"de Straße 1 2\r": "bad_size", "": "empty", "fr x 1": "too_few_fields"}


def test_compressed_dump_reads_like_plain_text(spark, scratch):
    import gzip
    lines = ["en The_Cat 5 100", "ru Москва 2 0", ""]
    path = os.path.join(scratch, "pagecounts-20261104-140000-00001.gz")
    with gzip.open(path, "wt", encoding="utf-8", newline="") as handle:
        handle.write("\n".join(lines) + "\n")
    rows = read_text_dump(spark, path).collect()
    assert sorted(r.line for r in rows) == sorted(lines)
    assert {r.source_file for r in rows} == {"pagecounts-20261104-140000-00001.gz"}

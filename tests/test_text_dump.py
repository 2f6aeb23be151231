"""Page-view ingest from text files, however they are cut for reading."""

from __future__ import annotations

import os

from kestrel.plans import pageviews as jobs


def _write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(f"{line}\n" for line in lines))
    return path


def test_lines_keep_their_numbers_in_split_and_repeated_files(spark, scratch):
    """Made-up lines; the first file is read in about 40 pieces, and one file is listed twice."""
    long = [f"en Title_{i} {i % 5} {i}" if i % 7 else ["", "en x 1", "de Straße 1 2\r", "en a  5"][i // 7 % 4] for i in range(4000)]
    short = ["ru Москва 2 0", "", "en Same 1 1", "en Same 1 1"]
    paths = [_write(scratch, "dump-00000", long), _write(scratch, "dump-00001", short)]
    out = os.path.join(scratch, "out")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        found = jobs.load_text_dump(spark, [*paths, paths[1]], out).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    valid = lambda line: len(line.split(" ")) >= 4 and all(p.isdigit() for p in line.split(" ")[2:4])
    wanted = [(name, i, *line.split(" ")[:2]) for name, lines in (("dump-00000", long), ("dump-00001", short))
              for i, line in enumerate(lines, 1) if valid(line)]
    assert sorted((r.source_file, r.line_number, r.project_code, r.page_title) for r in found) == sorted(wanted)
    bad = {(r.source_file, r.line_number): (r.line, r.reason) for r in jobs.read_dump_quarantine(spark, out).collect()}
    assert len(bad) == len(long) + len(short) - len(wanted)
    assert bad["dump-00001", 2] == ("", "empty") and bad["dump-00000", 15] == ("de Straße 1 2\r", "bad_size")


def test_empty_file(spark, scratch):
    path = _write(scratch, "dump-00000", [])
    assert jobs.load_text_dump(spark, path, os.path.join(scratch, "out")).count() == 0

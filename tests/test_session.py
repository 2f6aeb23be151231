"""Work folders come from the session's checkpoint setting."""

from __future__ import annotations

import os

from kestrel.session import checkpoint_root, stream_source, table_path, work_path
from tests.tables import lines_table


def test_work_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = work_path(spark, "job"), work_path(spark, "job")
    assert first != second
    assert first.startswith(root) and second.startswith(root)
    local = first[len("file:"):] if first.startswith("file:") else first
    assert os.path.isdir(local)


def test_stream_source_for_files_and_folders(spark, tmp_path):
    folder = str(tmp_path / "data")
    os.makedirs(folder)
    single = table_path(folder, "keyed_messages")
    with open(single, "wb") as handle:
        handle.write(b"")
    assert stream_source(folder, "keyed_messages") == (folder, "keyed_messages.parquet")
    lines_table(spark, folder, ["en a 1 1"])
    assert stream_source(folder, "pageview_lines") == (table_path(folder, "pageview_lines"), None)
    assert stream_source("s3a://bucket/hour", "pageview_lines") == ("s3a://bucket/hour/pageview_lines.parquet", None)

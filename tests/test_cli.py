"""The command line finds every job and runs one."""

from __future__ import annotations

import os

import pytest

from kestrel.__main__ import main
from tests.streams import stage
from tests.tables import messages


def test_run_writes_output(spark, mid_dir, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_projects", mid_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_a_stream_resumes_in_its_folder(spark, scratch):
    """The second run reads only the file that came after the first."""
    data, folder, out = (os.path.join(scratch, d) for d in ("data", "run", "out"))
    rows = messages(["a,1", "a,3", "b,2", "a,5"])
    topic = os.path.join(data, "keyed_messages.parquet")
    for part, total in ((rows[:2], 2), (rows[1:], 4)):
        stage(spark, topic, "keyed_messages", part)
        assert main(["stream_minute_averages", data, "--resume", folder, "--output", out]) == 0
        assert spark.read.parquet(out).agg({"messages": "sum"}).first()[0] == total
    assert len(os.listdir(os.path.join(folder, "checkpoint", "stream", "commits"))) >= 2
    with pytest.raises(SystemExit):
        main(["record_count", data, "--resume", folder])

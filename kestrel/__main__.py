"""Command line: run one job over a data folder and write or show its result.

    spark-submit --py-files kestrel.zip kestrel/__main__.py top_projects /data/hour --output /out/top
    python -m kestrel record_count /data/hour --show
    python -m kestrel stream_minute_averages /data/hour --resume /streams/minutes

Jobs are the public functions of ``kestrel.plans`` and ``kestrel.streaming``
that take ``(spark, data_dir)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kestrel.plans import backfill, keyed, matches, pageviews, predictions, selection
from kestrel.session import build_session
from kestrel.streaming import averages, dedupe, landing, lateness, scoring
from kestrel.streaming import pageviews as live_pageviews

MODULES = (pageviews, keyed, matches, predictions, selection, backfill, averages, dedupe, landing, lateness, live_pageviews, scoring)


def jobs() -> dict[str, object]:
    """Public functions whose first two parameters are ``spark, data_dir``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="kestrel", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the raw Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, nargs="?", const=20, default=None,
                        help="print the first rows of the result")
    parser.add_argument("--resume", metavar="FOLDER",
                        help="stream jobs: keep output and checkpoint here, and go on where the last run stopped")
    args = parser.parse_args(argv)
    options = {}
    if args.resume:
        if "folder" not in inspect.signature(available[args.job]).parameters:
            parser.error(f"{args.job} can't be resumed")
        options["folder"] = args.resume
    spark = build_session(app_name=f"kestrel-{args.job}")
    result = available[args.job](spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show is not None or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

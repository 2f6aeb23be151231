"""Structured Streaming jobs: keyed averages, stream deduplication, live page
view totals and match scoring, each with a checkpoint so a restart resumes
without loss or repeats."""

"""Line quality: the field against a sum over all ways to mark the lines, and made-up labelled texts."""

from __future__ import annotations

import itertools
import random

import numpy as np

from kestrel.llm.line_quality import _marginals, learn_quality, score_quality


def test_marginals_equal_the_sum_over_all_markings():
    chance = np.random.default_rng(5)
    lengths = [1, 4, 2, 7, 1]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    scores, pairs = chance.normal(0, 3, bounds[-1]), chance.normal(0, 1, (2, 2))
    good, both = _marginals(scores, pairs, bounds)
    for start, end in zip(bounds, bounds[1:]):
        weights = {}
        for marks in itertools.product((0, 1), repeat=end - start):
            inside = sum(scores[start + i] * (m - 0.5) for i, m in enumerate(marks))
            weights[marks] = np.exp(inside + sum(pairs[a, b] for a, b in zip(marks, marks[1:])))
        total = sum(weights.values())
        for i in range(end - start):
            assert np.isclose(good[start + i], sum(w for m, w in weights.items() if m[i]) / total)
            if i:
                assert np.isclose(both[1, 0, start + i], sum(w for m, w in weights.items() if m[i - 1] and not m[i]) / total)
    assert np.isfinite(_marginals(np.full(5000, -800.0), pairs, np.array([0, 5000]))[0]).all()


def test_quality_on_held_out_texts(spark, odd_documents):
    """Made-up texts: bad ones are mostly shouted or full of signs, and every text has some plain lines."""
    chance = random.Random(4)
    rows = []
    for i in range(400):
        lines = [" ".join("".join(chance.choices("abdeiknorstu", k=chance.randint(1, 8))) for _ in range(9)) + "." for _ in range(chance.randint(2, 9))]
        if i % 4 == 0:
            lines = [line.upper().replace(" ", "!! ") if i % 8 else line.replace(" ", " | ") for line in lines[1:]] + lines[:1]
        rows.append((i, "\n".join(lines), int(i % 4 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = learn_quality(table, table.where("doc_id < 300"))
    found = score_quality(table.where("doc_id >= 300"), model, 0.5).collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.95 * len(found)
    scored = score_quality(odd_documents, model, 0.3).collect()
    assert len(scored) == odd_documents.count() and all(0 <= r.score <= 1 for r in scored)
    assert score_quality(table.limit(0), model, 0.3).count() == 0
    only_good = learn_quality(table, table.where("quality = 1"))
    assert {r.score for r in score_quality(odd_documents, only_good, 0.3).collect()} == {1.0}

"""Misspelled titles and calibrated scores against plain searches."""

from __future__ import annotations

import random

from pyspark.ml.regression import IsotonicRegressionModel

from kestrel.operators.spelling import misspelled_titles
from kestrel.plans import outcomes
from kestrel.plans import pageviews as pageview_jobs
from tests.tables import T0, write_table


def _one_slip(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if [c for c in a if c in "0123456789"] != [c for c in b if c in "0123456789"] or a == b:
        return False
    if len(a) + 1 == len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1
                                and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])


def _slips(hits: dict[tuple[str, str], int]) -> set[tuple]:
    found = set()
    for (project, title), own in hits.items():
        near = [(-n, other) for (p, other), n in hits.items()
                if p == project and n > own and n >= 10 * own and len(title) >= 5 and _one_slip(title, other)]
        if near:
            n, other = min(near)
            found.add((project, title, own, other, -n))
    return found


def test_misspelled_titles_equal_a_search_of_all_pairs(spark):
    """Made-up titles of few letters, so that many are one slip apart."""
    chance = random.Random(4)
    titles = ["".join(chance.choices("aab1é😀_", k=chance.randint(0, 6))) for _ in range(1500)] + ["Main_Page", "Mian_Page", "Season_1", "Season_2"]
    rows = [(i, chance.choice(["en", "de"]), title, chance.choice([0, 1, 1, 2, 30, 400, 2**61 if i == 7 else 5]), 1) for i, title in enumerate(titles)]
    rows += [(5000, "en", "Main_Page", 900, 1), (5001, "en", "Mian_Page", 3, 1)]
    table = spark.createDataFrame(rows + rows[:50], "line_id long, project_code string, page_title string, page_hits long, page_size long")
    hits: dict[tuple[str, str], int] = {}
    for _, project, title, n, _ in rows:
        hits[project, title] = hits.get((project, title), 0) + n
    wanted = _slips(hits)
    assert {tuple(r) for r in misspelled_titles(table).collect()} == wanted and len(wanted) > 40


def test_forms_of_titles_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr("kestrel.operators.spelling.TITLES_PER_TASK", 1)
    table = spark.createDataFrame([(1, "en", "Main_Page", 90, 1), (2, "en", "Mian_Page", 3, 1)], "line_id long, project_code string, page_title string, page_hits long, page_size long")
    plan = misspelled_titles(table)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert any("(half#" in line for line in dealt) and not any("form#" in line for line in dealt)


def test_misspelled_titles_of_stored_lines(spark, small_dir):
    hits: dict[tuple[str, str], int] = {}
    for r in pageview_jobs.load_pageviews(spark, small_dir).collect():
        hits[r.project_code, r.page_title] = hits.get((r.project_code, r.page_title), 0) + r.page_hits
    assert {tuple(r) for r in pageview_jobs.misspelled_titles(spark, small_dir).collect()} == _slips(hits)


def _pooled(rows: list[tuple[float, int]]) -> dict[float, float]:
    """Neighbouring scores are pooled for as long as their shares of wins fall."""
    pools: list[list] = []
    for score in sorted({s for s, _ in rows}):
        wins = [w for s, w in rows if s == score]
        pools.append([[score], sum(wins), len(wins)])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            scores, won, n = pools.pop()
            pools[-1] = [pools[-1][0] + scores, pools[-1][1] + won, pools[-1][2] + n]
    return {score: won / n for scores, won, n in pools for score in scores}


def test_calibrated_scores(spark, scratch):
    chance = random.Random(6)
    scores = [round(chance.random(), 2) for _ in range(800)]
    rows = [(i, str(i), str(int(chance.random() < s)), str(s), T0) for i, s in enumerate(scores)]
    rows += [(900, "900", "1", "-0.0", T0), (901, "901", "0", "0.0", T0), (902, "902", "7", "0.5", T0), (903, "903", "1", None, T0)]
    write_table(spark, scratch, "prediction_log", rows)
    got = outcomes.calibrate_predictions(spark, scratch, f"{scratch}/model", f"{scratch}/table").collect()
    wanted = _pooled([(float(r[3]), int(r[2])) for r in rows[:802]])
    assert len(got) == 802 and all(abs(r.calibrated_probability - wanted[r.win_probability]) < 1e-12 for r in got)
    assert IsotonicRegressionModel.load(f"{scratch}/model").boundaries
    assert spark.read.parquet(f"{scratch}/table").count() == 802


def test_nothing_to_calibrate(spark, scratch):
    write_table(spark, scratch, "prediction_log", [])
    assert outcomes.calibrate_predictions(spark, scratch).count() == 0

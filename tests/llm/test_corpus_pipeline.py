"""Each stage of the corpus pipeline: odd rows, an empty table, and columns that bear the names of results."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

NAMES = ["score", "predicted", "fit", "lang_pred", "n_lines", "n_dropped", "row", "class_id", "own_0"]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: those of ids divisible by 5 hold insults, 91 is a copy of 2, and all share a line."""
    chance = random.Random(6)
    rows = []
    for i in range(200):
        words = ["".join(chance.choices(["ba", "ko", "ri", "tu", "me", "sa"], k=chance.randint(1, 4))) for _ in range(40)]
        if i % 5 == 0:
            for _ in range(5):
                words[chance.randrange(40)] = chance.choice(["blockhead", "nitwit", "dimwitted"])
        rows.append((i, " ".join(words) + "\nShare this page", "en", None, 1))
    rows[91] = (91, *rows[2][1:])
    rows += [(300, None, "en", "x", 0), (301, "", None, None, 0), (301, "", None, None, 0), (None, "ba ko ri", "en", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in NAMES}).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 5 == 0).cast("int").alias("toxic"))
    labels.write.parquet(os.path.join(path, "labels.parquet"))
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filtering_stages_keep_all_columns(spark, documents, folder, name, stage):
    left = stage(spark, documents, folder)
    assert left.columns == documents.columns and left.dtypes == documents.dtypes
    rows = left.collect()
    assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in NAMES if r.doc_id is not None)
    ids = [r.doc_id for r in rows]
    if name == "toxicity":
        assert sum(i % 5 == 0 for i in ids if i is not None and i < 200) <= 2 and {300, 301, None} <= set(ids) and len(ids) >= 155
    elif name == "language":
        assert len(ids) >= 195 and not {300, 301} & set(ids)
    elif name == "repeated lines":
        assert len(ids) == documents.count() and sum("Share this page" in (r.text or "") for r in rows) == 1
        assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)
    else:
        assert ids.count(301) == 1 and 2 in ids and 91 not in ids and 300 in ids
    assert stage(spark, documents.limit(0), folder).collect() == []
    plain = documents.select("doc_id", "text", "lang")
    assert stage(spark, plain, folder).columns == plain.columns


def test_packing_loses_no_token(spark, documents, folder):
    packed = corpus_pipeline.pack(spark, documents, folder)
    of_one = packed.where("doc_id = 7").agg(F.sum("length"), F.max("doc_tokens")).first()
    assert of_one[0] == of_one[1] > 0
    assert corpus_pipeline.pack(spark, documents.limit(0), folder).count() == 0

"""Language, toxicity, licences and repeated lines on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm.language import LONGEST_SEQUENCE, identify_language, learn_languages, learn_least_fit
from kestrel.llm.licenses import NOTICES, scan_licenses
from kestrel.llm.line_dedup import drop_repeated_lines
from kestrel.llm.toxicity import learn_toxicity, score_toxicity

WORDS = {"en": "the house and water with think that was from light", "de": "das haus und wasser mit nicht dass war von licht für"}


def _texts(language: str, count: int, seed: int) -> list[str]:
    chance = random.Random(seed)
    return [" ".join(chance.choices(WORDS[language].split(), k=12)) for _ in range(count)]


def test_language_of_known_and_unseen_words(spark, odd_documents):
    rows = [(i, t, lang) for lang in WORDS for i, t in enumerate(_texts(lang, 40, 1))] + [(1, None, "en"), (2, "the", None)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([("the water",), ("lichter wassern",), ("123 !",), (None,)], "text string")
    assert [r.lang_pred for r in identify_language(asked, model).collect()] == ["en", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in identify_language(odd_documents, model).collect())
    nothing = learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in identify_language(odd_documents, nothing).collect()} == {"und"}


def test_corpus_keeps_texts_in_labelled_languages(spark):
    """The last three texts are made up: two in alphabets that no labelled text has, and random letters."""
    good = [(i, t, lang) for lang in WORDS for i, t in enumerate(_texts(lang, 100, 1))] + [(300, "light", None), (301, "the lightest waters", None)]
    strange = [(400, "Привет мир как дела", None), (401, "日本語の文章です", None), (402, "xqzvk jwpfk zzkqj", None), (403, "123 !", None)]
    documents = spark.createDataFrame(good + strange, "doc_id long, text string, lang string")
    left = corpus_pipeline.keep_known_languages(spark, documents, "")
    assert sorted(left.collect()) == sorted(documents.where("doc_id < 400").collect())
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == documents.count()


def test_toxicity_on_held_out_texts(spark, odd_documents):
    """Made-up labels: toxic texts hold some of three insults."""
    chance = random.Random(3)
    rows = []
    for i in range(600):
        words = ["".join(chance.choices(["ba", "ko", "ri", "tu", "me", "sa"], k=chance.randint(1, 4))) for _ in range(40)]
        if i % 3 == 0:
            for _ in range(4):
                words[chance.randrange(40)] = chance.choice(["blockhead", "nitwit", "dimwitted"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(table.where("doc_id < 450"))
    found = score_toxicity(table.where("doc_id >= 450"), model, 0.3).collect()
    assert sum(r.predicted == r.toxic for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in score_toxicity(odd_documents, model, 0.3).collect())
    assert {r.score for r in score_toxicity(odd_documents, learn_toxicity(table.limit(0)), 0.3).collect()} == {0.0}


def test_licences_inside_texts(spark, odd_documents):
    filler = " ".join(_texts("en", 20, 5))
    rows = [(1, f"{filler}\nReleased under the MIT License.\n{filler}"), (2, filler), (3, None), (4, f"{filler} LICENSED under the Apache License -- version 2.0")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), keep=["doc_id"]).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (4, "Apache-2.0")]
    assert next(r for r in found if r.doc_id == 1).first_word == 240
    assert scan_licenses(odd_documents).count() == 0


def test_each_licence_is_told_from_its_relatives(spark):
    filler = " ".join(_texts("en", 3, 5))
    notices = [(name, re.sub("[{}]", "", text)) for name, texts in NOTICES.items() for text in texts]
    notices += [
        ("GPL-2.0", "It is licensed under the GNU General Public License, version 2."),
        ("LGPL-3.0", "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ]
    rows = [(i, f"{filler}\n{text}\n{filler}") for i, (_, text) in enumerate(notices)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), keep=["doc_id"]).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(notices)]


def test_short_notices_and_tags(spark):
    texts = {
        "This project is licensed under the MIT License.": "MIT",
        "# SPDX-License-Identifier: MIT\nimport os": "MIT",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "licensed under the Apache License 2.0": "Apache-2.0",
        "Licensed under the BSD 3-Clause License": "BSD-3-Clause",
        "licensed under the BSD 2-Clause License": "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "... nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.": "BSD-3-Clause",
        "The MIT campus is under construction, licensed brokers say.": None,
    }
    filler = " ".join(_texts("en", 9, 5))
    table = spark.createDataFrame([(i, f"{filler}\n{t}\n{filler}") for i, t in enumerate(texts)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in scan_licenses(table, keep=["doc_id"]).collect())
    assert found == [(i, name) for i, name in enumerate(texts.values()) if name]


def test_licences_equal_a_search_of_every_window(spark):
    """Notices with words changed at random: found if one window as long as the notice holds enough of its shingles."""
    chance = random.Random(9)
    notices = {name: [re.sub("[{}]", "", NOTICES[name][-1])] for name in ("Zlib", "ISC", "BSL-1.0")}
    documents = []
    for i in range(120):
        words = notices[chance.choice(list(notices))][0].split()
        for place in chance.sample(range(len(words)), chance.randint(0, 2)):
            words[place] = "changed"
        documents.append(" ".join(_texts("en", 3, i) + words + _texts("de", 3, i)))
    split = lambda text: re.sub(r"[\W_]+", " ", text.lower()).split()
    runs = lambda words: [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    wanted = set()
    for i, text in enumerate(documents):
        for name, (notice,) in notices.items():
            own, held = runs(split(notice)), runs(split(text))
            if max(len(set(own) & set(held[at : at + len(own)])) for at in range(len(held))) >= 0.8 * len(set(own)):
                wanted.add((i, name))
    table = spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in scan_licenses(table, notices, keep=["doc_id"]).collect()}
    assert found == wanted and len(wanted) > 40


def _plain_drop(texts: list[str | None], least: int) -> list[str]:
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate({c: c + 32 for c in range(65, 91)})
    counts = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    return ["\n".join(x for x in (t or "").split("\n") if not key(x) or counts[key(x)] < least) for t in texts]


def test_repeated_lines_go(spark, odd_documents):
    chance = random.Random(7)
    lines = ["Share this page", "  share THIS page\t", "", "É", "é", "once", "\x1cx", "x"] + [f"line {i}" for i in range(30)]
    texts = ["\n".join(chance.choices(lines, k=8)) for _ in range(60)] + [None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in drop_repeated_lines(table, 12).collect()}
    for i, wanted in enumerate(_plain_drop(texts, 12)):
        assert (found[i].text or "") == wanted and found[i].n_lines == len((texts[i] or "").split("\n"))
    first = {r.doc_id: r.text for r in drop_repeated_lines(table, 12, keep_first=True).collect()}
    assert sum((t or "").lower().count("share this page") for t in first.values()) == 1
    assert drop_repeated_lines(odd_documents, 2).count() == odd_documents.count()
    assert drop_repeated_lines(table.limit(0), 2).count() == 0


def test_least_fit_is_measured_on_every_labelled_text(spark):
    """Made-up words; more texts of one language than a model is learned from."""
    chance = random.Random(8)
    rows = [(i, " ".join("".join(chance.choices("abcdefgh", k=chance.randint(1, 6))) for _ in range(6)), "en") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(table)
    fits = sorted(r.fit for r in identify_language(table, model, keep=[], with_fit=True).collect())
    typical = 2 * learn_least_fit(table, model) - float(model.sequences[LONGEST_SEQUENCE][1].min())
    assert abs(typical - fits[39]) < 1e-6

"""Filter audit against plain counting, with copies, odd texts and tries cut into small pieces."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from kestrel.llm import filter_audit


def test_trie_holds_the_smallest_id_of_each_text():
    chance = random.Random(1)
    trie, least = filter_audit.TextTrie(), {}
    for number in chance.sample(range(10_000), 3000):
        text = "".join(chance.choices("abé😀", k=chance.randint(0, 7)))
        trie.insert(text, number)
        least[text] = min(number, least.get(text, number))
    assert dict(trie.ends()) == least and len(list(trie.ends())) == len(least)


def _plain(documents: list[tuple], labels: dict) -> dict:
    least, parts = {}, {}
    for number, text, _ in documents:
        if number is not None:
            least[text or ""] = min(number, least.get(text or "", number))
    for number, text, part in documents:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        failed = [
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search("[#$%&*|]", text)),
            number is not None and number > least[text],
        ]
        parts.setdefault(part or "", []).append(("".join(f for f, yes in zip("ABCDE", failed) if yes), labels.get(number, (0, 0))))
    found = {}
    for part, rows in parts.items():
        shares = Counter()
        for order in map("".join, permutations("ABCDE")):
            for step, own in enumerate(order, 1):
                here = [marks for failed, marks in rows if own in failed and not set(failed) & set(order[: step - 1])]
                shares[own] += len(here)
                found[part, order, step] = [
                    sum(not set(failed) & set(order[:step]) for failed, _ in rows),
                    len(here),
                    sum(own in failed for failed, _ in rows) - len(here),
                    sum(failed == own for failed, _ in rows),
                    sum(good == 1 for good, _ in here),
                    sum(toxic == 1 for _, toxic in here),
                ]
        for (of, order, step), row in found.items():
            if of == part:
                row.append(shares[order[step - 1]])
    return found


def test_every_order_equals_plain_counting(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 400)
    chance = random.Random(2)
    words = ["one", "Two", "THREE", "four", "five|", "six", " seven", "É"] + [f"w{i}" for i in range(200)]
    texts = odd_texts + [" ".join(chance.choices(words, k=chance.choice([3, 90, 130]))) for _ in range(25)]
    documents = [(i, chance.choice(texts), chance.choice(["en", "de", None, ""])) for i in range(200)]
    documents += [documents[3], (None, "one", "en"), (None, "one", "en")]
    labels = {i: (chance.randint(0, 1), chance.choice([0, 1, None])) for i in range(0, 200, 3)}
    table = spark.createDataFrame(documents, "doc_id long, text string, lang string").withColumn("failed", F.lit(9)).repartition(5)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.failure_counts(table, marks))
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r.part, r.filter_order, r.step): [r[c] for c in columns] for r in found.collect()} == _plain(documents, labels)
    assert filter_audit.audit_orders(filter_audit.failure_counts(table.limit(0), marks)).count() == 0

"""How document filters interact: what each removes, in any order they may run in.

Four filters judge a text by itself; the fifth removes copies. Copies are found
with radix tries of whole texts. Texts are dealt by range of their first
characters, by longer beginnings where many texts share these; each task puts
its texts into a compressed trie that holds the smallest id where a text ends.

Which filters a document fails is one of 32 combinations. Only their counts are
kept, and every order of the filters is worked out from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.texts import slices

FILTERS = "ABCDE"
BLANKS = " \t\n\v\f\r"
FEWEST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10
#: Text that one trie holds, about: a larger share of a task is cut where the beginnings change.
TRIE_BYTES = 64 << 20
#: Characters by which texts are dealt first, and where that leaves too many together.
BEGINNINGS = (32, 1024)


class TextTrie:
    """A compressed trie: each edge bears a piece of text, each end of a text its smallest id."""

    def __init__(self) -> None:
        self.children: dict[str, list] = {}  # by first character: piece, smallest id or None, children
        self.least = None

    def insert(self, text: str, number: int) -> None:
        """Add a text, or lower the id at its end."""
        if not text:
            self.least = number if self.least is None else min(self.least, number)
            return
        children, at = self.children, 0
        while True:
            node = children.get(text[at])
            if node is None:
                children[text[at]] = [text[at:], number, {}]
                return
            piece = node[0]
            if not text.startswith(piece, at):
                shared = _common(piece, text, at)
                node[:] = [piece[:shared], None, {piece[shared]: [piece[shared:], node[1], node[2]]}]
            at += len(node[0])
            if at == len(text):
                node[1] = number if node[1] is None else min(node[1], number)
                return
            children = node[2]

    def ends(self) -> Iterator[tuple[str, int]]:
        """Every text with its smallest id."""
        if self.least is not None:
            yield "", self.least
        waiting = [("", node) for node in self.children.values()]
        while waiting:
            before, (piece, least, children) = waiting.pop()
            text = before + piece
            if least is not None:
                yield text, least
            waiting += [(text, child) for child in children.values()]


def _common(piece: str, text: str, at: int) -> int:
    """Length of the longest beginning of ``piece`` found in ``text`` at ``at``; not all of it is."""
    low, high = 0, min(len(piece), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(piece[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def _least_ids(rows: DataFrame, beginning: Column | None = None) -> DataFrame:
    """Each text once per trie, with its smallest id.

    A trie ends after ``TRIE_BYTES``, but only where ``beginning`` changes.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held, last = TextTrie(), 0, None
        for batch in batches:
            for part in slices(batch, "text", TRIE_BYTES // 8):
                begins = part.column("beginning").to_pylist()
                for text, number, begin in zip(part.column("text").to_pylist(), part.column("id").to_pylist(), begins):
                    if held > TRIE_BYTES and begin != last:
                        yield from _ends(trie)
                        trie, held = TextTrie(), 0
                    trie.insert(text, number)
                    held, last = held + len(text), begin
        yield from _ends(trie)

    marked = rows.select("text", "id", (F.monotonically_increasing_id() if beginning is None else beginning).alias("beginning"))
    return marked.mapInArrow(build, "text string, id long")


def _ends(trie: TextTrie) -> Iterator[pa.RecordBatch]:
    texts, numbers, held = [], [], 0
    for text, number in trie.ends():
        texts.append(text)
        numbers.append(number)
        held += len(text)
        if held > TRIE_BYTES // 8:
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(numbers, pa.int64())], ["text", "id"])
            texts, numbers, held = [], [], 0
    yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(numbers, pa.int64())], ["text", "id"])


def first_texts(rows: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """Every text's smallest id and the text's checksum: ``id``, ``checksum``.

    Copies meet in the tries of their tasks before anything is shuffled, so a
    text that many rows share travels once per task. Rows without an id are left out.
    """
    plain = rows.select(F.coalesce(text, F.lit("")).alias("text"), F.col(order).cast("long").alias("id")).where("id is not null")
    few = _least_ids(plain)
    few = few.withColumns({"b0": F.substring("text", 1, BEGINNINGS[0]), "b1": F.xxhash64(F.substring("text", 1, BEGINNINGS[1])), "b2": F.xxhash64("text")})
    dealt = few.repartitionByRange("b0", "b1", "b2").sortWithinPartitions("b0", "b1", "b2")
    return _least_ids(dealt, F.col("b2")).select("id", F.xxhash64("text").alias("checksum"))


def judge_texts(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add ``alone``, the filters that a whole text fails by itself, as bits: A is 1, B 2, C 4, D 8.

    A: too few words. B: too few different words. C: too many capitals. D: signs of markup.
    """
    plain = F.btrim(F.col(text), F.lit(BLANKS))
    words = F.when(plain != "", F.split(plain, f"[{BLANKS}]+")).otherwise(F.array().cast("array<string>"))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    split = rows.withColumn("words", words)
    failed = [
        F.size("words") < FEWEST_WORDS,
        100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT * F.size("words"),
        100 * capitals > MOST_CAPITALS * F.length(text),
        F.col(text).rlike("[#$%&*|]"),
    ]
    return split.withColumn("alone", sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))).drop("words")


def failure_counts(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents per part and combination of failed filters, and those labelled good or toxic.

    Needs ``doc_id`` and ``text`` and the labels' ``quality`` and ``toxic``. A
    text is a copy if a smaller id has the same one. A null text is empty, a null
    part an empty string, and a document without an id is no copy.
    """
    plain = documents.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    judged = judge_texts(plain).select("doc_id", "part", "alone", F.xxhash64("text").alias("checksum"))
    firsts = first_texts(documents).withColumnsRenamed({"id": "first_id", "checksum": "first_checksum"})
    same = (F.col("doc_id") == F.col("first_id")) & (F.col("checksum") == F.col("first_checksum"))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    found = judged.join(firsts, same, "left").join(marks, F.col("doc_id") == F.col("labelled"), "left")
    copy = F.when(F.col("first_id").isNull() & F.col("doc_id").isNotNull(), 16).otherwise(0)
    return found.groupBy("part", (F.col("alone") + copy).alias("failed")).agg(
        F.count("*").alias("documents"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )


def audit_orders(counts: DataFrame) -> DataFrame:
    """What every filter does at its step of every order, from :func:`failure_counts`.

    ``kept`` are left after the step and ``removed`` go in it; ``redundant`` fail
    its filter but went before; ``unique_fails`` fail no other filter; ``good_lost``
    and ``toxic_lost`` are the labelled among the removed. ``shapley`` is what the
    filter removes, summed over all orders.
    """
    sets = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("sets"))
    orders = F.explode(F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)]))
    steps = sets.select("part", "sets", orders.alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    def bits(names: Column) -> Column:
        each = F.split(names, "")
        return F.aggregate(each, F.lit(0), lambda total, name: total + F.when(name == "", 0).otherwise(F.pow(F.lit(2), F.ascii(name) - 65).cast("int")))

    steps = steps.withColumns({"own": bits(F.substr("filter_order", "step", F.lit(1))), "before": bits(F.substr("filter_order", F.lit(1), F.col("step") - 1))})
    own, before, failed = F.col("own"), F.col("before"), lambda group: group["failed"]

    def total(wanted, what: str = "documents") -> Column:
        return F.aggregate("sets", F.lit(0).cast("long"), lambda so_far, group: so_far + F.when(wanted(group), group[what]).otherwise(0))

    def removed(group: Column) -> Column:
        return (failed(group).bitwiseAND(own) != 0) & (failed(group).bitwiseAND(before) == 0)

    audited = steps.select(
        "part",
        "filter_order",
        "step",
        "own",
        total(lambda g: failed(g).bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        total(removed).alias("removed"),
        total(lambda g: (failed(g).bitwiseAND(own) != 0) & (failed(g).bitwiseAND(before) != 0)).alias("redundant"),
        total(lambda g: failed(g) == own).alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
    )
    shares = audited.groupBy(F.col("part").alias("of"), F.col("own").alias("filter")).agg(F.sum("removed").alias("shapley"))
    return audited.join(shares, (F.col("part") == F.col("of")) & (F.col("own") == F.col("filter"))).drop("own", "of", "filter")

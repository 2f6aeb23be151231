"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or a system message at most, then user and
assistant in turn, the assistant last. The cheapest edits that make one are
found by interval parsing: a grammar in Chomsky normal form tells what a span
of turns can become, each span keeps its cheapest edits for each of these
forms, and neighbouring spans are joined, shortest first, until one is left.

Only one letter for each turn gathers per conversation; texts never do. Rows
are ordered by range, so that a conversation of any length spreads over tasks.

Rows need the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are
ignored. A null role or text counts as one blank, a null turn comes first, and
turns of one number are ordered by role and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import kept

#: Costs of the edits, by their initials: keep, rerole, delete, insert.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
#: What a cut-off turn costs if it stays.
CUT_OFF = 5
#: Initials of the roles that a conversation may hold; other roles are marked with a dot.
ROLES = "sua."
FAULTS = ["none", "blank", "duplicate", "truncated"]
#: A role may follow another: system before user, then user and assistant in turn.
FOLLOWS = {"su", "ua", "au"}
#: A span's form is the first and the last role that it ends up with, or empty.
SOUND = ("", "ua", "sa")
NOT_BLANK = r"[^\x20\x09-\x0D]"

Span = dict[str, tuple[int, str]]


def _join(left: Span, right: Span) -> Span:
    """The cheapest edits of two neighbouring spans for each form that they make together."""
    best: Span = {}
    for before, (cost, edits) in left.items():
        for after, (more, further) in right.items():
            if before and after and before[1] + after[0] not in FOLLOWS:
                continue
            form = before[:1] + after[1:] if before and after else before or after
            found = (cost + more, edits + further)
            if form not in best or found < best[form]:
                best[form] = found
    return best


INSERTED: Span = {"": (0, ""), "uu": (COSTS["I"], "I"), "aa": (COSTS["I"], "I")}


@lru_cache(maxsize=None)
def _turn(kind: str) -> Span:
    """The forms that a single turn can take, with messages inserted around it."""
    role, fault = ROLES[(ord(kind) - 97) // 4], FAULTS[(ord(kind) - 97) % 4]
    span: Span = {"": (COSTS["D"], "D")}
    if fault in ("none", "truncated"):
        extra = CUT_OFF if fault == "truncated" else 0
        span |= {r + r: (COSTS["R"] + extra, "R") for r in "ua"}
        if role != ".":
            span[role + role] = (COSTS["K"] + extra, "K")
    while (wider := _join(_join(INSERTED, span), INSERTED)) != span:
        span = wider
    return span


@lru_cache(maxsize=1 << 14)
def _short(kinds: str) -> Span:
    """The forms of a few turns; most conversations share such runs."""
    return _turn(kinds) if len(kinds) == 1 else _join(_short(kinds[: len(kinds) // 2]), _short(kinds[len(kinds) // 2 :]))


def cheapest_repair(kinds: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones the first in ASCII order.

    ``kinds`` has a letter for each turn, see :func:`_kind`. Edits are initials,
    deleted turns and inserted messages included. Neither part of a span's edits
    depends on the other, and of equally cheap ones none begins with another, so
    the first in order stays first in a longer span.
    """
    spans = [_short(kinds[i : i + 4]) for i in range(0, len(kinds), 4)] or [{"": (0, "")}]
    while len(spans) > 1:
        spans = [_join(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return min(spans[0][form] for form in SOUND if form in spans[0])


def _steps(kinds: str, audit: str) -> list[str]:
    """What happens at each turn: pairs of an edit and the role it gives, a dot if it gives none."""
    steps, last, waiting, place = [], "", "", 0
    for edit in audit:
        new = "a" if last == "u" else "u"
        if edit == "K":
            last = ROLES[(ord(kinds[place]) - 97) // 4]
        elif edit != "D":
            last = new
        step = edit + (new if edit in "RI" else ".")
        if edit != "I":
            steps.append(waiting + step)
            place, waiting = place + 1, ""
        elif steps:
            steps[-1] += step
        else:
            waiting += step
    return steps


def order_turns(rows: DataFrame) -> DataFrame:
    """The turns as a stored table, with their ``place`` in the order of all conversations.

    Long conversations are cut where a range of rows ends.
    """
    plain = rows.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = [F.col(c).asc_nulls_first() for c in plain.columns]
    ranges = plain.repartitionByRange(*order).sortWithinPartitions(*order)
    return kept(ranges.withColumn("place", F.monotonically_increasing_id()))


def _kind(role: Column, fault: Column) -> Column:
    """One letter from ``a`` on: four faults for each role of ``ROLES``."""
    initial = F.position(F.substring(role, 1, 1), F.lit(ROLES[:3]))
    number = F.when((initial == 0) | (role == ""), 3).otherwise(initial - 1)
    return F.char(97 + 4 * number + fault)


def find_faults(turns: DataFrame) -> DataFrame:
    """Each turn's ``place``, its first fault as a number into ``FAULTS``, and its ``kind``.

    A turn is blank without a character other than blanks, a duplicate if an
    earlier one of its conversation has its role and text, and truncated if its
    last such character doesn't end a sentence.
    """
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    message = F.struct("conv_id", "role", F.md5("text").alias("text"))
    light = turns.select("conv_id", "place", F.col("role"), end.alias("end"), message.alias("message"))
    first = light.groupBy("message").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    fault = F.when(F.col("end") == "", 1).when(again, 2).when(~F.col("end").isin(".", "!", "?"), 3).otherwise(0)
    found = light.join(first, "message", "left")
    return found.select("conv_id", "place", fault.alias("fault"), _kind(F.col("role"), fault).alias("kind"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation of :func:`order_turns`, as a stored table.

    ``blank``, ``duplicate`` and ``truncated`` count faulty turns, ``illegal``
    neighbours whose roles don't follow each other. ``parts`` holds, for each run
    of places, its first one and the steps at each turn.
    """
    letters = F.transform(F.sort_array(F.collect_list(F.struct("place", "kind"))), lambda turn: turn["kind"])
    runs = find_faults(turns).groupBy("conv_id", F.shiftright("place", 33).alias("run")).agg(
        F.min("place").alias("first"), F.array_join(letters, "").alias("kinds")
    )
    whole = runs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "kinds"))).alias("runs"))
    names = ["blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {' long, '.join(names)} long, audit string, parts array<struct<first: long, steps: string>>"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for runs in batch.column("runs").to_pylist():
                kinds = "".join(run["kinds"] for run in runs)
                roles = "".join(ROLES[(ord(k) - 97) // 4] for k in kinds)
                faults = [sum(kinds.count(chr(97 + 4 * role + fault)) for role in range(4)) for fault in (1, 2, 3)]
                illegal = sum(a + b not in FOLLOWS for a, b in zip(roles, roles[1:]))
                cost, audit = cheapest_repair(kinds)
                steps, parts, at = _steps(kinds, audit), [], 0
                for run in runs:
                    parts.append({"first": run["first"], "steps": " ".join(steps[at : at + len(run["kinds"])])})
                    at += len(run["kinds"])
                rows.append(dict(zip(names, [*faults, illegal, cost])) | {"audit": audit, "parts": parts})
            result = pa.Table.from_pylist(rows, PLAN).combine_chunks().to_batches()
            for part in result:
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *part.columns], ["conv_id", *PLAN.names])

    return kept(whole.mapInArrow(repair, schema))


PLAN = pa.schema(
    [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("parts", pa.list_(pa.struct([("first", pa.int64()), ("steps", pa.string())])))]
)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations, one row per message, in the order of ``place`` and ``step``.

    ``edit`` is what was done to it; deleted turns stay out, and inserted messages
    have an empty text and no turn.
    """
    runs = plans.select(F.explode("parts").alias("run")).select("run.first", F.posexplode(F.split("run.steps", " ")).alias("at", "steps"))
    steps = runs.select((F.col("first") + F.col("at")).alias("place"), F.posexplode(F.regexp_extract_all("steps", F.lit("(..)"))).alias("step", "what"))
    edits = steps.select("place", "step", F.substring("what", 1, 1).alias("edit"), F.substring("what", 2, 1).alias("gives")).where("edit != 'D'")
    added = F.col("edit") == "I"
    role = F.when(F.col("gives") == "u", "user").when(F.col("gives") == "a", "assistant").otherwise(F.col("role"))
    return turns.join(edits, "place").select(
        "conv_id", F.when(~added, F.col("turn")).alias("turn"), role.alias("role"), F.when(added, "").otherwise(F.col("text")).alias("text"), "place", "step", "edit"
    )


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line feeds.

    A digest is made in order, so a conversation's messages pass through one
    task; they are read from the sorted rows and never held together.
    """
    lines = messages.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line")
    kind = messages.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        names = ["conv_id", "sha256"]
        for batch in batches:
            keys, made = batch.column("conv_id"), []
            for key, line in zip(keys.to_pylist(), batch.column("line").to_pylist()):
                if state is None or key != last:
                    if state is not None:
                        made.append((last, state.hexdigest()))
                    last, state = key, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([m[0] for m in made], keys.type), pa.array([m[1] for m in made], pa.string())], names)
            kept_type = keys.type
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], kept_type), pa.array([state.hexdigest()], pa.string())], names)

    return ordered.mapInArrow(digest, f"conv_id {kind}, sha256 string")


def turn_gaps(turns: DataFrame) -> DataFrame:
    """How many turn numbers are missing between each conversation's first and last."""
    numbers = turns.groupBy("conv_id", "turn").agg(F.count("*").alias("n")).groupBy("conv_id")
    missing = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return numbers.agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))

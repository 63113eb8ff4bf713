"""Repair of conversations whose messages are missing, blank, repeated or out of turn.

A conversation is well formed when it is empty or an optional system message is followed by
questions and answers in turn.  The cheapest way to get there is a lightest derivation:
an item says how far a conversation is read and which role came last, each edit deduces an
item from another, and the item with the least (cost, messages read, edits) is final when it is
taken from the agenda.  Every edit makes this weight larger, so an item that is
taken once need not be looked at again.

Conversations are cut into segments of SEGMENT messages.  For each segment all ways from
one role to another are derived in parallel; such results are again steps of a derivation, which
joins SEGMENT of them at a time until a conversation is whole.  Texts stay out of this:
a segment is a string of roles and faults, and equal strings are derived once by a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldvisits.llm.components import checkpointed
from fieldvisits.llm.ordering import group_name, numbered
from fieldvisits.llm.words import slices

BLANKS = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a cut-off message that stays.
TRUNCATED_COST = 3
SEGMENT = 128

#: The last role of what is read, and the roles that may follow it: '' is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Last roles with which a conversation may end.
ENDS = ("", "a")


class Way(NamedTuple):
    """From one last role to another at some cost, with the initials of the edits."""

    start: str
    end: str
    cost: int
    audit: str


class Piece(NamedTuple):
    """Some messages in a row: the outer roles, neighbours out of turn, and the lightest ways through."""

    first: str
    last: str
    illegal: int
    ways: list[Way]


_PIECE = "struct<first:string,last:string,illegal:bigint,ways:array<struct<start:string,end:string,cost:bigint,audit:string>>>"


def message_edits(role: str, fault: str) -> list[Way]:
    """The edits of one message: ``role`` is its initial, ``fault`` b(lank), d(uplicate), t(runcated) or '.'."""
    ways = [Way(last, last, COST[DELETE], DELETE) for last in FOLLOWS]
    if fault not in "bd":
        more = TRUNCATED_COST * (fault == "t")
        for last, roles in FOLLOWS.items():
            ways += [Way(last, role, COST[KEEP] + more, KEEP)] if role in roles else []
            ways += [Way(last, new, COST[REROLE] + more, REROLE) for new in roles if new != "s"]
    return ways


INSERTS = [Way(last, new, COST[INSERT], INSERT) for last, roles in FOLLOWS.items() for new in roles if new != "s"]


def lightest(steps: Sequence[Sequence[Way]], start: str, inserts: Sequence[Way] = (), goals: Iterable[str] = ()) -> list[Way]:
    """The lightest way from ``start`` through all ``steps`` to each last role, or to the first of ``goals`` only.

    Of ways that cost the same, the one whose edits sort first.  Two such ways never begin
    with each other, so what is lightest in part is so in the whole.
    """
    goals, final, found = set(goals), set(), []
    best = {(0, start): (0, "")}
    agenda = [(0, 0, "", start)]
    while agenda:
        cost, read, audit, last = heappop(agenda)
        if (read, last) in final:
            continue
        final.add((read, last))
        done = read == len(steps)
        if done:
            found.append(Way(start, last, cost, audit))
            if last in goals:
                return found[-1:]
        for ways, at in ((inserts, read), (() if done else steps[read], read + 1)):
            for way in ways:
                if way.start == last and (at, way.end) not in final:
                    weight = (cost + way.cost, audit + way.audit)
                    if weight < best.get((at, way.end), (float("inf"),)):
                        best[at, way.end] = weight
                        heappush(agenda, (weight[0], at, weight[1], way.end))
    return found


def _illegal(roles: str) -> int:
    """Neighbours that are not system and user, user and assistant, or assistant and user."""
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))


@lru_cache(maxsize=100_000)
def read_segment(codes: str, whole: bool) -> Piece:
    """A segment from two characters (role and fault) per message; ``whole`` if it is all of its conversation."""
    steps = [message_edits(codes[i], codes[i + 1]) for i in range(0, len(codes), 2)]
    if whole:
        ways = lightest(steps, "", INSERTS, ENDS)
    else:
        ways = [way for start in FOLLOWS for way in lightest(steps, start, INSERTS)]
    return Piece(codes[0], codes[-2], _illegal(codes[::2]), ways)


def join_segments(pieces: Sequence[Piece], whole: bool) -> Piece:
    """Several segments in a row as one."""
    steps = [piece.ways for piece in pieces]
    ways = lightest(steps, "", goals=ENDS) if whole else [way for start in FOLLOWS for way in lightest(steps, start)]
    between = sum(_illegal(x.last + y.first) for x, y in zip(pieces, pieces[1:]))
    return Piece(pieces[0].first, pieces[-1].last, between + sum(piece.illegal for piece in pieces), ways)


def _in_order(value: str) -> Column:
    """The collected ``value`` of a group's rows by ``place``."""
    return F.array_sort(F.collect_list(F.struct("place", value)))[value]


def _derived(messages: DataFrame) -> DataFrame:
    """(name, piece): the lightest repair of each conversation of ``messages`` (name, place, code)."""
    read = F.udf(lambda codes, whole: read_segment(codes, whole), _PIECE)
    join = F.udf(lambda pieces, whole: join_segments(pieces, whole), _PIECE)

    def grouped(rows: DataFrame, value: str) -> DataFrame:
        part = F.floor(F.col("place") / SEGMENT).alias("part")
        parts = rows.groupBy("name", part).agg(_in_order(value).alias("parts"))
        several = rows.groupBy("name").agg((F.max("place") < SEGMENT).alias("whole"))
        return parts.join(several, "name")

    pieces = grouped(messages, "code").select("name", F.col("part").alias("place"), "whole", read(F.array_join("parts", ""), "whole").alias("piece"))
    pieces, out = checkpointed(pieces), []
    while True:
        out.append(pieces.where("whole").select("name", "piece"))
        rest = pieces.where("not whole").select("name", "place", "piece")
        if rest.isEmpty():
            break
        pieces = checkpointed(grouped(rest, "piece").select("name", F.col("part").alias("place"), "whole", join("parts", "whole").alias("piece")))
    found = out[0]
    for more in out[1:]:
        found = found.union(more)
    return found


def _kept_messages(repairs: DataFrame) -> DataFrame:
    """(name, place, position, new_role) of every message of the repaired conversations.

    ``place`` is where the message was before (inserted: null); ``new_role`` is null where it
    keeps its role.
    """

    def rows(batches):
        for part in (part for batch in batches for part in slices(batch)):
            audits = part["audit"].to_pylist()
            lengths = np.array([len(x) for x in audits])
            edits = np.frombuffer("".join(audits).encode(), np.uint8)
            chat, starts = np.repeat(np.arange(len(audits)), lengths), np.cumsum(lengths) - lengths
            inserted = edits == ord(INSERT)
            read = np.concatenate([[0], np.cumsum(~inserted)])
            place = read[1:] - 1 - read[starts][chat]
            stays = np.flatnonzero(edits != ord(DELETE))
            chat = chat[stays]
            sizes = np.bincount(chat, minlength=len(audits))
            position = np.arange(len(stays)) - (np.cumsum(sizes) - sizes)[chat]
            # Questions and answers are pairs, so an odd number has a system message in front.
            turn = pa.array(["user", "assistant"]).take(pa.array((position - sizes[chat] % 2) % 2))
            kept = pa.array(edits[stays] == ord(KEEP))
            yield pa.RecordBatch.from_pydict({
                "name": part["name"].take(pa.array(chat)), "place": pa.array(place[stays], mask=inserted[stays]),
                "position": pa.array(position), "new_role": pc.if_else(kept, None, turn),
            })

    return repairs.select("name", "audit").mapInArrow(rows, "name string, place long, position long, new_role string")


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation of ``rows`` (conv_id, turn, role, text), and the repaired messages.

    Messages come by turn, null first; those of one turn by role and then by a hash of the text.
    A message without a character other than blanks is blank, one whose role and text came
    before is a duplicate, and one that does not end in '.', '!' or '?' is truncated; the first of
    these counts.  Blank and repeated messages are deleted.  Others can be kept or made a user's
    or assistant's, and empty ones of these two be inserted.

    The report has conv_id, gaps (turns missing between the first and the last), blank,
    duplicate, truncated, illegal (neighbours out of turn), cost and audit (initials of the
    edits in order).  The messages have conv_id, position, role and text.  Nulls in role and text
    count as empty, rows with a null conv_id are one conversation, and other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = rows.select(group_name("conv_id").alias("name"), "conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"))))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", "b").when(end.isin(".", "!", "?"), ".").otherwise("t")
    initial = F.rpad(F.substring("role", 1, 1), 1, " ")
    light = rows.select("name", "conv_id", "turn", "role", "digest", initial.alias("initial"), fault.alias("fault"))
    placed = numbered(checkpointed(light), "name", ["turn", "role", "digest"]).drop("role")

    first = placed.groupBy("name", "digest").agg(F.min("place").alias("first"))
    repeated = (F.col("place") > F.col("first")) & (F.col("fault") != "b")
    messages = placed.join(first, ["name", "digest"]).withColumn("fault", F.when(repeated, "d").otherwise(F.col("fault"))).drop("first")
    messages = checkpointed(messages)

    turns = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    faults = [F.count_if(F.col("fault") == code).alias(name) for code, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))]
    counts = messages.groupBy("name").agg(F.first("conv_id").alias("conv_id"), turns.alias("gaps"), *faults)
    repairs = checkpointed(_derived(messages.select("name", "place", F.concat("initial", "fault").alias("code"))))
    way = F.col("piece.ways")[0]
    repairs = repairs.select("name", F.col("piece.illegal").alias("illegal"), way["cost"].alias("cost"), way["audit"].alias("audit"))
    report = counts.join(repairs, "name")

    # Only one message with a role and text stays in a conversation, so these tell which text belongs where.
    texts = rows.groupBy("name", "digest").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    kept = _kept_messages(repairs).join(messages.select("name", "place", "digest"), ["name", "place"], "left")
    repaired = kept.join(texts, ["name", "digest"], "left")
    conv_id = F.when(F.col("name") != "", F.expr("substring(name, 2)")).cast(rows.schema["conv_id"].dataType)
    return report.drop("name"), repaired.select(
        conv_id.alias("conv_id"), "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )

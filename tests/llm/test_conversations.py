"""Conversation repair against a search over all edits, on made-up chat turns."""

import random
from functools import cache

import pytest

from fieldvisits.llm import conversations

SCHEMA = "position string, conv_id long, turn long, role string, text string, name long"


def cheapest(codes):
    """(cost, edits) of the best repair, from the last message to the first."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(at, last, inserts):
        options = [(0, "")] if at == len(codes) and last in ("", "a") else []
        step = lambda cost, edit, after: options.append((cost + after[0], edit + after[1])) if after else None
        for role in follows[last] if inserts < 3 else "":
            if role != "s":
                step(3, "I", rest(at, role, inserts + 1))
        if at < len(codes):
            role, fault = codes[at]
            step(4, "D", rest(at + 1, last, 0))
            if fault not in "bd":
                more = 3 * (fault == "t")
                if role in follows[last]:
                    step(more, "K", rest(at + 1, role, 0))
                for new in follows[last].replace("s", ""):
                    step(3 + more, "R", rest(at + 1, new, 0))
        return min(options, default=None)

    return rest(0, "", 0)


def repaired(rows, audit):
    """The messages that the edits give, applied one by one."""
    out, left = [], iter(rows)
    system = (len(audit) - audit.count("D")) % 2
    for edit in audit:
        role, text = next(left) if edit != "I" else (None, "")
        if edit != "D":
            turn = "user" if (len(out) - system) % 2 == 0 else "assistant"
            out.append((role if edit == "K" else turn, text))
    return out


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        body = text.rstrip(" \t\n\x0b\f\r")
        fault = "b" if not body else "d" if (role, text) in seen else "." if body[-1] in ".!?" else "t"
        seen.add((role, text))
        out.append(((role or " ")[0], fault))
    return out


def made_up(rng, length):
    texts = ["Fine.", "Really?", "cut of", " \n", "", "Done! ", "ünd"]
    return [(rng.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.") for _ in range(length)]


@pytest.mark.parametrize("segment", [2, 3, conversations.SEGMENT])
def test_equals_a_search_over_all_edits(spark, monkeypatch, segment):
    monkeypatch.setattr(conversations, "SEGMENT", segment)
    rng = random.Random(segment)
    chats = {i: made_up(rng, rng.choice([1, 2, 3, 5, 8, 13, 30])) for i in range(120)}
    rows = [("x", i, 2 * turn, role, text, 7) for i, chat in chats.items() for turn, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    report, messages = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = {}
    for r in messages.collect():
        got.setdefault(r["conv_id"], {})[r["position"]] = (r["role"], r["text"])
    found = {r["conv_id"]: r for r in report.collect()}
    assert set(found) == set(chats)
    for i, chat in chats.items():
        codes, row = faults(chat), found[i]
        assert (row["cost"], row["audit"]) == cheapest(tuple(codes))
        assert [got.get(i, {})[k] for k in range(len(got.get(i, {})))] == repaired(chat, row["audit"])
        assert [row["blank"], row["duplicate"], row["truncated"]] == [sum(f == k for _, f in codes) for k in "bdt"]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(codes, codes[1:]))
        assert row["gaps"] == len(chat) - 1


def test_nulls_repeated_rows_and_long_texts(spark):
    rows = [("x", None, None, None, None, 1), ("x", 1, None, "user", "Hi.", 1), ("x", 1, 3, "user", "Hi.", 1), ("x", 1, 3, "user", "Hi.", 1)]
    rows += [("x", 1, 4, "assistant", "w " * 200_000 + ".", 1)]
    report, messages = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["cost"], r["audit"]) for r in report.collect()} == {
        None: (0, 1, 0, 4, "D"), 1: (0, 0, 2, 8, "KDDK"),
    }
    assert sorted((r["position"], r["role"], len(r["text"])) for r in messages.collect()) == [(0, "user", 3), (1, "assistant", 400_001)]
    report, messages = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == messages.count() == 0

"""Conversation repair against a search through all edits."""

import hashlib
import itertools
import random
import re

from starlane.llm import conversations
from starlane.llm.conversations import Edit, comes_first, conversation_audits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, summary string, step int"


def _cheapest(turns):
    """Every way to edit the turns (up to two inserts in each place), cheapest and ASCII-least first."""
    ways, seen, counts = [("", 0, ())], [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.append((role, text))
        if fault:
            counts[fault] += 1
        more = 3 * (fault == "truncated")
        edits = [("D", 4, ())]
        if fault not in ("blank", "duplicate"):
            edits += [("K", more, ((role, text),)), *[("R", 3 + more, ((r, text),)) for r in ("user", "assistant")]]
        inserts = [("I" * n, 3 * n, tuple((r, "") for r in roles)) for n in range(3)
                   for roles in itertools.product(("user", "assistant"), repeat=n)]
        ways = [(a + i + e, c + ic + ec, out + io + eo) for a, c, out in ways for i, ic, io in inserts for e, ec, eo in edits
                if re.fullmatch("(s?(ua)*u?)?", "".join(r[:1] or "?" for r, _ in out + io + eo))]
        best = {}  # any end with the same roles goes on alike
        for way in ways:
            initials = "".join(r[:1] for r, _ in way[2])
            end = (initials[-1:], len(initials) == 0)
            best.setdefault(end, []).append(way)
        ways = [w for group in best.values() for w in group if w[1] <= min(g[1] for g in group)]
    done = [(c + 3 * len(tail), a + "I" * len(tail), out + tail) for a, c, out in ways
            for tail in ((), (("assistant", ""),), (("user", ""), ("assistant", "")))
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in out + tail))]
    cost, audit, out = min(done)
    return counts, cost, audit, "\n".join(f"{r}:{t}" for r, t in out)


def test_repairs_match_a_search_through_all_edits(spark):
    rng = random.Random(11)
    # Made-up chats: few texts, so that some repeat, and roles in any order.
    chats = {0: [("user", "Hi."), ("assistant", "Yes?")], 1: [("system", "Be kind.")], 2: [(" ", "a."), (None, "b.")]}
    for i in range(3, 150):
        chats[i] = [(rng.choice(["user", "assistant", "system", "user", "assistant", "tool", "", None]),
                     rng.choice(["One.", "Two!", "Three", "Four? ", "", " \n", None, "Five.", "Six.", "Seven", "é"]))
                    for _ in range(rng.randint(1, 7))]
    rows = [(i, 2 * t if t else None, r, x, "s", 1) for i, chat in chats.items() for t, (r, x) in enumerate(chat)]
    got = {r.conv_id: r for r in conversation_audits(
        spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame([(i,) for i in range(151)], "conv_id long")
    ).collect()}
    assert len(got) == 151 and got[150].audit == "" and got[150].cost == 0
    assert got[150].repaired_sha256 == hashlib.sha256().hexdigest()
    for i, chat in chats.items():
        turns = [(" " if r is None else r, " " if x is None else x) for r, x in chat]
        counts, cost, audit, text = _cheapest(turns)
        assert (got[i].cost, got[i].audit) == (cost, audit), turns
        assert {k: got[i][k] for k in counts} == counts
        assert got[i].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        pairs = ["".join(p) for p in itertools.pairwise(r[:1] for r, _ in turns)]
        assert got[i].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert got[i].gaps == max(0, len(chat) - 2)


def test_repaired_turns_of_a_long_conversation(spark):
    # Made-up chat of 20,000 turns without the fifth and with one turn twice.
    rows = [(7, t, "user" if t % 2 else "assistant", f"Text {t}.", "", 0) for t in range(1, 20_001) if t != 5]
    rows.append(rows[99])
    out = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4)).orderBy("step").collect()
    summary = out[-1].summary
    assert summary.audit == "KKKKI" + "K" * 96 + "D" + "K" * 19_899 and (summary.cost, summary.gaps) == (7, 1)
    assert [(r.role, r.text) for r in out[3:6]] == [("assistant", "Text 4."), ("user", ""), ("assistant", "Text 6.")]
    assert sum(r.edit == "D" for r in out) == summary.duplicate == 1


def test_open_edits_stay_few():
    repair = conversations.Repair()
    for t in range(5000):
        list(repair.add(conversations.Turn(t, "user" if t % 2 else "tool", f"{t}.", False)))
        assert all(last.depth - repair.root.depth < 50 for _, last in repair.open.values())


def test_audits_compare_like_strings_even_if_hashes_collide(monkeypatch):
    rng = random.Random(2)
    for prime in (conversations.PRIME, 3):
        monkeypatch.setattr(conversations, "PRIME", prime)
        audits = [(Edit(None), "")]
        for _ in range(300):
            last, text = rng.choice(audits)
            letter = rng.choice("DIK")
            audits.append((Edit(last, letter), text + letter))
        root = audits[0][0]
        for _ in range(3000):
            (x, a), (y, b) = rng.choice(audits), rng.choice(audits)
            assert comes_first(x, y) == (a < b), (prime, a, b)
        assert root.depth == 0


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).count() == 0 and conversation_audits(none, none).count() == 0

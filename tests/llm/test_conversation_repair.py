"""Conversation repair against a search through all edits. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

from casework.llm import conversation_repair
from casework.llm.conversation_repair import audit_conversations, repair_conversations

ROLES = ["system", "user", "assistant", " ", "uncle"]
TEXTS = ["Yes.", "No!", "Well", "Why? ", "", "\t\n"]


def cheapest(turns):
    """Cost, audit and repaired lines by trying all edits, with up to two inserts in a row."""
    options = []
    seen = set()
    for role, text in turns:
        visible = text.strip(" \t\n\x0b\x0c\r")
        must_go = not visible or (role, text) in seen
        extra = int(not must_go and visible[-1] not in ".!?")
        seen.add((role, text))
        kept = [] if must_go else [("K", extra, [(role, text)]), ("R", 2 + extra, [("user", text)]),
                                   ("R", 2 + extra, [("assistant", text)])]
        options.append([("D", 3, []), *kept])
    inserts = [("I" * n, 2 * n, [(r, "") for r in roles]) for n in range(3)
               for roles in itertools.product(["user", "assistant"], repeat=n)]
    best = None
    steps = [inserts]
    for o in options:
        steps += [o, inserts]
    # Only the pattern's place matters for what may follow, so ways are cut by it.
    ways = {"": [(0, "", [])]}
    for step in steps:
        found = {}
        for group in ways.values():
            for (cost, audit, out), (letters, more, added) in itertools.product(group, step):
                lines = out + added
                initials = "".join(r[:1] if r.strip() else "x" for r, _ in lines)
                if re.fullmatch(r"(s?(ua)*u?)?", initials):
                    way = (cost + more, audit + letters, lines)
                    place = initials[-1:] or "start"
                    if place not in found or way[:2] < found[place][0][:2]:
                        found[place] = [way]
        ways = found
    for group in ways.values():
        for way in group:
            initials = "".join(r[:1] for r, _ in way[2])
            if re.fullmatch(r"(s?(ua)+)?", initials) and (best is None or way[:2] < best[:2]):
                best = way
    return best


def made_up(n, seed, longest=7):
    pick = random.Random(seed)
    return {c: sorted((t, pick.choice(ROLES), pick.choice(TEXTS))
                      for t in range(pick.randint(1, longest))) for c in range(n)}


def frame(spark, conversations):
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, role, text in turns]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")


def check(spark, conversations):
    turns = frame(spark, conversations)
    repaired = {}
    for r in sorted(repair_conversations(turns).collect(), key=lambda r: (r.conv_id, r.turn)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: r for r in audit_conversations(turns).collect()}
    assert found.keys() == conversations.keys()
    for conv_id, rows in conversations.items():
        cost, audit, lines = cheapest([(role, text) for _, role, text in rows])
        text = "\n".join(f"{role}:{text}" for role, text in lines)
        row = found[conv_id]
        assert (row.cost, row.audit) == (cost, audit), rows
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert repaired.get(conv_id, []) == lines


def test_repairs_are_the_cheapest(spark):
    check(spark, made_up(1500, 1))


def test_long_conversations_settle_on_the_way(spark, monkeypatch):
    pick = random.Random(5)
    long = [(t, pick.choice(ROLES), f"{t}{pick.choice('.x')}") for t in range(3000)]
    check(spark, {1: long, 2: long[:2049], 3: [(t, "user", "") for t in range(2500)]})


def test_settling_changes_nothing():
    for settle_every in (1, 3, 1024):
        results = []
        for turns in made_up(300, 2, 12).values():
            repair = conversation_repair.Repair()
            edits = []
            for n, (_, role, text) in enumerate(turns, 1):
                edits += repair.add(role, text, not text.strip(), text == "Well")
                if n % settle_every == 0:
                    edits += repair._settle()
            cost, rest = repair.finish()
            results.append((cost, "".join(e.letter for e in edits + rest)))
        if settle_every == 1:
            expected = results
        assert results == expected


def test_a_hash_collision_is_noticed(monkeypatch):
    monkeypatch.setattr(conversation_repair, "_PRIME", 3)
    pick = random.Random(3)
    for _ in range(500):
        ways = []
        start = conversation_repair.Edit(None)
        for _ in range(2):
            node = start
            for letter in pick.choices("DIKR", k=6):
                node = conversation_repair.Edit(node, letter)
            ways.append(node)
        a, b = ways
        letters = [conversation_repair._letters(w) for w in ways]
        if letters[0] != letters[1]:
            assert conversation_repair.comes_first(a, b) == (letters[0] < letters[1])


def test_faults_and_gaps(spark):
    turns = spark.createDataFrame([
        (1, None, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, None, "x"), (1, 5, "assistant", None),
        (None, None, "user", "Hello."), (None, None, "assistant", "Hello!")],
        "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in audit_conversations(turns).collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].truncated,
            found[1].illegal) == (2, 1, 1, 1, 3)
    # Roles of one turn number are taken in text order: the assistant speaks first here.
    assert (found[None].gaps, found[None].illegal, found[None].cost) == (0, 0, 4)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert audit_conversations(turns).count() == 0 and repair_conversations(turns).count() == 0

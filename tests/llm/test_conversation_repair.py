"""Conversation repair against a search of all edits, on turns made up for the tests."""

import hashlib
import itertools
import random
import re

from shopmart.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def all_repairs(kinds):
    """Every sequence of edits with up to two insertions in each gap, as (cost, audit)."""
    def options(kind):
        stays = int(kind[1:] == "t")
        yield 3, "D", ""
        if kind[1:] != "x":
            yield stays, "K", kind[0]
            yield 2 + stays, "R", "u"
            yield 2 + stays, "R", "a"

    gap = [(2 * n, "I" * n, "".join(r)) for n in range(3) for r in itertools.product("ua", repeat=n)]
    choices = [gap]
    for kind in kinds:
        choices += [list(options(kind)), gap]
    for edits in itertools.product(*choices):
        if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in edits)):
            yield sum(e[0] for e in edits), "".join(e[1] for e in edits)


def test_cheapest_edits_equal_a_search_of_all():
    kinds = [r + f for r in "sua " for f in ("", "x", "t")]
    draw = random.Random(3)
    for length in range(4):
        for _ in range(25 if length > 1 else 12):
            case = draw.choices(kinds, k=length)
            assert cr.cheapest_edits(case) == min(all_repairs(case)), case


def test_long_conversations_split_alike():
    draw = random.Random(9)
    case = draw.choices([r + f for r in "sua" for f in ("", "", "x", "t")], k=301)
    one_by_one = cr.turn_cells(case[0])
    for kind in case[1:]:
        one_by_one = cr.combine(one_by_one, cr.turn_cells(kind))
    assert cr.cheapest_edits(case) == min(one_by_one[0, end] for end in cr.ENDS if (0, end) in one_by_one)


def expected(turns):
    """The report of one conversation, step by step."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    turns = [(n, r or "", t or "") for n, r, t in turns]
    numbers = {n for n, _, _ in turns if n is not None}
    kinds, counts, seen = [], {"x": 0, "d": 0, "t": 0}, set()
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        fault = "x" if not end else "d" if (role, text) in seen else "t" if end not in ".!?" else ""
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        kinds.append((role[:1] or " ") + fault.replace("d", "x"))
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(kinds, kinds[1:]))
    cost, audit = cr.cheapest_edits(kinds)
    out, rows = [], iter(turns)
    for edit in audit:
        due = "assistant" if out and out[-1][0] == "u" else "user"
        _, role, text = next(rows) if edit != "I" else (0, "", "")
        if edit != "D":
            out.append(f"{role if edit == 'K' else due}:{text}")
    assert re.fullmatch("(s?(ua)+)?", "".join(o[0] for o in out))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, counts["x"], counts["d"], counts["t"], illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_report_over_odd_conversations(spark):
    draw = random.Random(7)
    texts = ["Hi.", "Yes!", "no end", "", " \t", None, "Why?\n", "Hi. ", "é…", "x" * 50_000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool", "User"]
    rows = [
        (c, draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts), "own")
        for c in [None, *range(40)] for _ in range(draw.randint(1, 14))
    ]
    rows += [(50, i, ("user", "assistant")[i % 2], f"Turn {i}.", "own") for i in range(3000)] + rows[:20]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in {r[0] for r in rows} | {99}], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in cr.repair_report(turns, ids).collect()}
    assert found.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    by_conversation = {}
    for conv_id, *turn, _ in rows:
        by_conversation.setdefault(conv_id, []).append(tuple(turn))
    assert found == {c: expected(t) for c, t in by_conversation.items()}
    assert found[50][6] == "K" * 3000


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert cr.repair_report(nothing, nothing).count() == 0

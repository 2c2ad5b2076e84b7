import itertools
import random
import re

from cornerman.llm import chat


def cheapest(roles):
    """Lowest cost over all ways to label turns, merge them and insert empty ones."""
    best = float("inf")
    for path in itertools.product((1, 2, 3), repeat=len(roles)):
        cost, before = 0, 0
        for role, new in zip(roles, path):
            cost += chat.COSTS[role, before, new]
            before = new
        best = min(best, cost)
    return best


def cost(roles, path):
    return sum(chat.COSTS[r, s, q] for r, s, q in zip(roles, [0, *path], path))


def test_repair_is_cheapest():
    for roles in itertools.chain(itertools.product(range(4), repeat=4), [(3, 3, 1, 2, 2, 0), (1, 1, 3, 3, 2, 1)]):
        assert cost(roles, chat.repair(list(roles))) == cheapest(roles)


def test_long_transcripts_cost_the_same_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(chat, "STRETCH_TURNS", 5)
    rng = random.Random(8)
    # Made-up turns, most out of order.
    rows = [(c, t, rng.choice(["user", "assistant", "System ", "bot", None]), f"text {t}") for c in range(6) for t in range([1, 4, 5, 23, 60, 61][c])]
    rows += [(None, 1, "user", "x"), (7, None, "assistant", None), (7, 2, "user", ""), (7, 2, "user", "")]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == len(rows)
    for conv in range(6):
        turns = sorted((r for r in found if r.conv_id == conv), key=lambda r: (r.stretch, r.place))
        roles = [chat.ROLES.index(r) if r in chat.ROLES else 0 for r in ((t.role or "").strip().lower() for t in turns)]
        path = [chat.ROLES.index(t.repaired_role) for t in turns]
        assert [t.turn for t in turns] == list(range(len(turns)))
        assert cost(roles, path) == cost(roles, chat.repair(roles))
        text = "".join(t.rendered for t in turns)
        order = re.findall(r"<\|(system|user|assistant)\|>\n.*?<\|end\|>\n", text, re.S)
        assert "".join(re.findall(r"<\|(?:system|user|assistant)\|>\n.*?<\|end\|>\n", text, re.S)) == text
        assert re.fullmatch("s?(ua)*u?", "".join(r[0] for r in order))


def test_empty_table(spark):
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string, part int")).count() == 0

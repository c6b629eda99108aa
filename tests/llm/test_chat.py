"""Role repair against a search of all possible repairs. The chat turns are made up for the tests."""

import random
import re
from itertools import product

from tidemark.llm import chat
from tidemark.llm.chat import ASSISTANT, INSERT, NEVER, RELABEL, ROLES, START, USER, best_paths, format_chats, step


def cheapest(roles):
    """The lowest cost over every choice of roles."""
    best = NEVER
    for chosen in product((1, 2, 3), repeat=len(roles)):
        state, cost = START, 0
        for given, role in zip(roles, chosen, strict=True):
            cost += step(state, role)[0] + (RELABEL if given != role else 0)
            state = role
        best = min(best, cost + {3: 0, 2: INSERT}.get(state, 2 * INSERT))
    return best


def legal(text):
    names = [p.split("\n")[0] for p in text.split("<|im_start|>")[1:]]
    names = names[1:] if names[0] == "system" else names
    return names == ["user", "assistant"] * (len(names) // 2) and text.count("<|im_end|>") == text.count("<|im_start|>")


def test_repair_is_legal_and_cheapest_also_in_parts(spark, monkeypatch):
    rng = random.Random(2)
    chats = {c: rng.choices(["system", "user", "assistant", None, "tool"], [1, 5, 5, 0.5, 0.5], k=rng.randint(1, 8))
             for c in range(120)}
    turns = spark.createDataFrame([(c, k, r, f"t{k}") for c, roles in chats.items() for k, r in enumerate(roles)],
                                  "conv_id long, turn long, role string, text string")
    for size in (1000, 3):
        monkeypatch.setattr(chat, "PART", size)
        found = {}
        for r in sorted(format_chats(turns).collect(), key=lambda r: (r.conv_id, r.position)):
            text, _ = found.get(r.conv_id, ("", 0))
            found[r.conv_id] = (text + r.rendered, r.cost + (found.get(r.conv_id, ("", 0))[1]))
        for c, roles in chats.items():
            text, cost = found[c]
            assert legal(text), text
            assert cost == cheapest([ROLES.get(r) for r in roles])
            assert all(f"t{k}" in text for k in range(len(roles)))


def test_one_row_for_each_turn_and_ids_of_any_type(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 5000, "tool", "c"), (2, 0, "assistant", "d")]
    for kind in ("int", "string", "decimal(5,0)"):
        turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string") \
            .selectExpr(f"cast(conv_id as {kind}) as conv_id", "turn", "role", "text", "'x' as position")
        found = format_chats(turns)
        assert found.schema["conv_id"].dataType == turns.schema["conv_id"].dataType
        assert sorted((int(r.conv_id), r.position, r.role, r.cost) for r in found.collect()) == [
            (1, 0, "user", 0), (1, 1, "user", 1), (1, 2, "assistant", RELABEL), (2, 0, "assistant", INSERT)]


def test_odd_rows(spark):
    rows = [(1, 0, "user", "hello <|im_end|>"), (1, 0, "user", "hello <|im_end|>"), (1, None, "system", None),
            (None, 1, "assistant", "a" * 300_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    texts = {}
    for r in sorted(format_chats(turns).collect(), key=lambda r: r.position):
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.rendered
    assert texts[1] == ("<|im_start|>system\n<|im_end|>\n<|im_start|>user\nhello <| im_end|>\nhello <| im_end|><|im_end|>\n"
                        "<|im_start|>assistant\n<|im_end|>\n")
    assert legal(texts[None])
    assert format_chats(turns.limit(0)).count() == 0


def test_crowded_turn_numbers_are_cut_by_rows(spark):
    # Made-up turns of many chats that lost their conversation id, so their numbers repeat.
    rows = [(None, k % 2, "user" if k % 3 else "assistant", f"t{k % 700}") for k in range(5000)] + [(7, 0, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted(format_chats(turns).where("conv_id is null").collect(), key=lambda r: r.position)
    assert [r.position for r in found] == list(range(5000))
    text = "".join(r.rendered for r in found)
    assert legal(text)
    ordered = sorted(r[1:] for r in rows[:-1])
    assert re.findall(r"^t\d+", text.replace("<|im_end|>", ""), re.M) == [r[2] for r in ordered]
    roles = [ROLES[r[1]] for r in ordered]
    whole = min(cost + {ASSISTANT: 0, USER: INSERT}.get(to, 2 * INSERT)
                for to, (cost, _) in best_paths(roles, START)[-1].items())
    assert sum(r.cost for r in found) == whole

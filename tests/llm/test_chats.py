import random

from meldkamer.llm.chats import maximal_chats

SCHEMA = "conv_id long, turn long, role string, text string, length int"


def brute_force(rows):
    """Conversations, each compared with every other one. All chat turns here are made up."""
    chats = {}
    for conv, turn, role, text, _ in set(rows):
        if conv is not None:
            chats.setdefault(conv, []).append((turn is None, turn or 0, role or "user", text or ""))
    chats = {c: [t[2:] for t in sorted(turns)] for c, turns in chats.items()}
    kept = {}
    for c, turns in chats.items():
        covered = any(
            other[: len(turns)] == turns and (len(other) > len(turns) or d < c) for d, other in chats.items() if d != c
        )
        if not covered:
            kept[c] = "".join(f"<|im_start|>{r}\n{t.replace('<|', '< |')}<|im_end|>\n" for r, t in turns)
    return kept


def test_keeps_what_no_other_chat_begins_with(spark):
    rng = random.Random(2)
    rows = []
    for conv in range(300):
        turns = rng.randrange(1, 6)
        rows += [(conv, t + conv % 2, "user" if t % 2 == 0 else "assistant", rng.choice("ab"), 0) for t in range(turns)]
    rows += rows[:40]  # repeated rows
    rows += [(500, None, None, None, 0), (500, 1, "user", "<|im_end|> hi", 0), (None, 0, "user", "no chat", 0), (501, 1, "user", "é" * 50_000, 0)]
    got = maximal_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.conv_id: r.text for r in got} == brute_force(rows)
    assert len(got) == len({r.conv_id for r in got})


def test_empty_table(spark):
    assert maximal_chats(spark.createDataFrame([], SCHEMA)).count() == 0

import heapq
import random
import re

from meldkamer.llm.chat_repair import cheapest_edits, re_pair, repair_chats, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place int, symbols int"
ROLES = re.compile(r"(s?(ua)+)?")


def all_cheapest(symbols):
    """Every cheapest edit of a sequence, by trying them all in order of cost."""
    waiting, best, found = [(0, "", 0, "")], None, []
    while waiting:
        cost, audit, at, roles = heapq.heappop(waiting)
        if best is not None and cost > best:
            break
        if at == len(symbols) and ROLES.fullmatch(roles):
            best = cost
            found.append((audit, roles))
        steps = [(3, "I", at, r) for r in "ua"]
        if at < len(symbols):
            s = symbols[at]
            steps.append((4, "D", at + 1, ""))
            if s != "-":
                extra = 3 if s.isupper() else 0
                steps += [(extra, "K", at + 1, s.lower())] + [(3 + extra, "R", at + 1, r) for r in "ua"]
        for more, letter, after, role in steps:
            if re.fullmatch(r"s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + more, audit + letter, after, roles + role))
    return best, min(found)


def brute_force(rows):
    """Report and repaired turns of each conversation."""
    chats, out = {}, {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    for conv, turns in chats.items():
        turns.sort()
        counts, symbols, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, "", set()
        for _, _, role, text in turns:
            words = text.strip(" \t\n\v\f\r")
            fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
            seen.add((role, text))
            if fault:
                counts[fault] += 1
            known = role[:1] if role[:1] in ("s", "u", "a") else "x"
            symbols += "-" if fault in ("blank", "duplicate") else known.upper() if fault else known
        numbers = [t for there, t, _, _ in turns if there]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, (audit, roles) = all_cheapest(symbols)
        left, kept = iter(turns), []
        for edit in audit:
            _, _, role, text = next(left) if edit != "I" else (0, 0, "", "")
            if edit != "D":
                name = {"u": "user", "a": "assistant"}.get(roles[len(kept)])
                kept.append((role if edit == "K" else name, text))
        out[conv] = ((gaps, *counts.values(), illegal, cost, audit), kept)
    return out


def test_equals_trying_all_edits(spark):
    # Made-up chat turns with deliberate faults.
    rng = random.Random(4)
    rows = []
    for conv in range(250):
        for turn in range(rng.randrange(1, 7)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((conv, rng.choice([turn, turn, turn + 1, None]), role, rng.choice(["Yes.", "No!", "why ", "é. \n", "", " \t", None, "So?"]), 0, 0))
    rows += rows[:30]
    rows += [(None, 1, "user", "Hi.", 0, 0), (900, None, None, None, 0, 0)]
    rows += [(901, t, "user" if t % 2 == 0 else "assistant", f"{t} {'x' * 2000}.", 0, 0) for t in range(600)]
    turns = spark.createDataFrame(rows, SCHEMA)
    repairs = repair_chats(turns)
    expected = brute_force(rows)
    assert {r[0]: tuple(r[1:]) for r in repairs.collect()} == {c: e[0] for c, e in expected.items()}
    got = {}
    for r in sorted(repaired_turns(turns, repairs).collect(), key=lambda r: (r.conv_id, r.place)):
        got.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.place == len(got[r.conv_id])
    assert got == {c: e[1] for c, e in expected.items() if e[1]}


def test_long_sequences_share_their_rules():
    part = b"suauAuaua-uauxa"
    cost, audit = cheapest_edits([part * 2000])[0]
    assert len(audit.replace("I", "")) == 2000 * len(part)
    sequences = [part * 3, b"", b"aaaaa", b"aaaa", part]
    compressed, rules = re_pair(sequences)

    def spell(symbol):
        return bytes([symbol]) if symbol < 256 else b"".join(map(spell, rules[symbol]))

    assert [b"".join(map(spell, c)) for c in compressed] == sequences and rules


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    repairs = repair_chats(turns)
    assert repairs.count() == 0 and repaired_turns(turns, repairs).count() == 0

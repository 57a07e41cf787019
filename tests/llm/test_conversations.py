"""Conversation repair against an exhaustive search over all edits."""

import hashlib
import random
import re

import pytest

from arbiscope.llm import conversations

ROLES = ["user", "assistant", "system", "user", "assistant", " ", "tool"]
SCHEMA = "conv_id long, turn long, role string, text string, search string"


def every_edit(turns):
    """(cost, letters, hash) of the best repair, found by trying all edits that cost less than deleting everything."""
    best = [2 * len(turns), "D" * len(turns), []]

    def go(at, cost, letters, lines, roles, inserted):
        if cost > best[0]:
            return
        if at == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles) and (cost, letters) < (best[0], best[1]):
                best[:] = [cost, letters, lines]
        if inserted < 2:
            for name in ("user", "assistant"):
                go(at, cost + 5, letters + "I", [*lines, f"{name}:"], roles + name[0], inserted + 1)
        if at == len(turns):
            return
        role, text, unwanted, truncated = turns[at]
        go(at + 1, cost + 2, letters + "D", lines, roles, 0)
        if not unwanted:
            extra = 5 * truncated
            go(at + 1, cost + extra, letters + "K", [*lines, f"{role}:{text}"], roles + role[0], 0)
            for name in ("user", "assistant"):
                go(at + 1, cost + extra + 1, letters + "R", [*lines, f"{name}:{text}"], roles + name[0], 0)

    go(0, 0, "", [], "", 0)
    return best[0], best[1], hashlib.sha256("\n".join(best[2]).encode()).hexdigest()


@pytest.mark.parametrize("chunk", [64, 2, 1])
def test_search_equals_every_edit(monkeypatch, chunk):
    """Made-up turns; short chunks check that shortened weights decide alike."""
    monkeypatch.setattr(conversations, "CHUNK_TURNS", chunk)
    rng = random.Random(chunk)
    for _ in range(100):
        turns = [(rng.choice(ROLES), f"t{k}", rng.random() < .15, rng.random() < .3) for k in range(rng.randrange(6))]
        search = conversations._Search()
        for turn in turns:
            search.add(*turn)
        assert search.finish() == every_edit(turns)


def test_faults_and_odd_rows(spark):
    """Made-up chat turns with nulls, repeated rows, gaps and one very long conversation."""
    rows = [(1, 0, "user", "Hi.", "x"), (1, 3, "assistant", "Yes.", "x"), (1, 3, "assistant", "Yes.", "x"),
            (2, None, None, None, "x"), (2, 5, "user", "cut", "x"), (None, 1, "user", "A?", "x"),
            *[(4, k, "ua"[k % 2] + "x", f"{k}.", "x") for k in range(1000)]]
    known = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    found = {r.conv_id: r for r in conversations.repair(spark.createDataFrame(rows, SCHEMA), known).collect()}
    assert set(found) == {1, 2, 3, None, 4}
    one, two, three, four = (found[k] for k in (1, 2, 3, 4))
    assert (one.gaps, one.duplicate, one.illegal, one.cost, one.audit) == (2, 1, 1, 2, "KKD")
    assert one.repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()
    assert (two.gaps, two.blank, two.truncated, two.cost, two.audit) == (0, 1, 1, 4, "DD")
    assert tuple(three)[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert (found[None].cost, found[None].audit) == (2, "D")
    assert (four.cost, four.audit) == (0, "K" * 1000)
    assert four.repaired_sha256 == hashlib.sha256(
        "\n".join("ua"[k % 2] + f"x:{k}." for k in range(1000)).encode()).hexdigest()


def test_empty_table(spark):
    assert conversations.repair(spark.createDataFrame([], SCHEMA)).count() == 0

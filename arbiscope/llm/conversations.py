"""Cheapest repair of conversations whose turns are missing, blank, repeated or cut off.

A repaired conversation is empty, or an optional system turn followed by
user-assistant pairs. The edits of one conversation are a path through a small
acyclic graph: after each turn the path is in one of four states, named by the
last role written. A path's weight is one integer. Its high digits are the
cost; below them stands one digit for each edit letter, in order, padded with
zeros at the end. The smaller integer is therefore the cheaper path or, at
equal cost, the one whose letters come first in the alphabet, and an ordinary
shortest-path search by integer minimum decides everything.

Turns are read as a sorted stream. After every few turns the letters so far
are replaced by their rank among the four states, so that the integers stay
short however long a conversation is.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, LEFT_TRUNCATED = 0, 1, 2, 5, 5
LETTERS = " DIKR"  # in the order of their digits, which is alphabetical
_DELETE, _INSERT, _KEEP, _REROLE = (LETTERS.index(c) for c in "DIKR")
DIGIT_BITS = 3
BLANKS = " \t\n\x0b\x0c\r"
NAMES = {"u": "user", "a": "assistant"}

# States by the last role written; nothing, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT_ROLE = ["u", "u", "a", "u"]
# From each state: the state and the number of turns inserted before the next one.
INSERTED = [[(NOTHING, 0), (USER, 1), (ASSISTANT, 2)], [(SYSTEM, 0), (USER, 1), (ASSISTANT, 2)],
            [(USER, 0), (ASSISTANT, 1)], [(ASSISTANT, 0), (USER, 1)]]
CHUNK_TURNS, CHUNK_CHARS = 64, 4_000_000

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired_sha256 string")


@functools.cache
def _moves(state: int, role: str, unwanted: bool, truncated: bool) -> list[tuple[int, int, int, int]]:
    """What can be done about the next turn: new state, cost, letters as digits and their number.

    Turns may be inserted before it. An unwanted turn can only be deleted.
    """
    moves = []
    left = LEFT_TRUNCATED if truncated else 0
    for now, count in INSERTED[state]:
        edits = [(now, DELETE, _DELETE)]
        if not unwanted:
            edits.append((AFTER[NEXT_ROLE[now]], REROLE + left, _REROLE))
            if role == NEXT_ROLE[now] or (role == "s" and now == NOTHING):
                edits.append((AFTER[role], KEEP + left, _KEEP))
        for new, cost, letter in edits:
            moves.append((new, INSERT * count + cost, _digits([_INSERT] * count + [letter]), count + 1))
    return moves


def _digits(letters: list[int]) -> int:
    return functools.reduce(lambda number, letter: number << DIGIT_BITS | letter, letters, 0)


class _Search:
    """Shortest path over the turns of one conversation.

    ``paths`` holds by state (weight, letters used, state at the chunk's start);
    ``past`` holds by state the letters and the text hash of the chunks before.
    """

    def __init__(self):
        self.paths = {NOTHING: (0, 0, NOTHING)}
        self.past = {NOTHING: (None, hashlib.sha256())}
        self.turns: list[tuple[str, str]] = []
        self.chars = 0
        self.bits = DIGIT_BITS * (3 * CHUNK_TURNS + 3)

    def add(self, role: str, text: str, unwanted: bool, truncated: bool) -> None:
        """Extend every path by one turn and keep the best for each state."""
        found: dict[int, tuple] = {}
        for state, (weight, used, start) in self.paths.items():
            for new, cost, digits, count in _moves(state, role[:1], unwanted, truncated):
                better = weight + (cost << self.bits) + (digits << (self.bits - DIGIT_BITS * (used + count)))
                if new not in found or better < found[new][0]:
                    found[new] = better, used + count, start
        self.paths = found
        self.turns.append((role, text))
        self.chars += len(text)
        if len(self.turns) == CHUNK_TURNS or self.chars > CHUNK_CHARS:
            self._shorten()

    def _letters(self, path) -> str:
        """The letters of the current chunk; the digit of the rank before them is left out."""
        weight, used, _ = path
        first = 1 if self.past[path[2]][0] else 0
        return "".join(LETTERS[weight >> (self.bits - DIGIT_BITS * k) & 7] for k in range(first + 1, used + 1))

    def _replay(self, path):
        """(letters linked to those before, hash of the repaired text) of one path."""
        before, digest = self.past[path[2]]
        letters, state, digest = self._letters(path), path[2], digest.copy()
        turns = iter(self.turns)
        for letter in letters:
            role, text = ("", "") if letter == "I" else next(turns)
            if letter == "D":
                continue
            if letter != "K":
                role = NAMES[NEXT_ROLE[state]]
            line = f"{role}:{text}" if state == NOTHING else f"\n{role}:{text}"
            digest.update(line.encode("utf-8", "surrogatepass"))
            state = AFTER[role[0]]
        return (before, letters), digest

    def _shorten(self) -> None:
        """Start a new chunk: paths keep their cost and the rank of their letters.

        Every path ends with the letter of the same turn here, so none of the
        letter rows is the beginning of another and ranks order them for good.
        """
        mask = (1 << self.bits) - 1
        past = {state: self._replay(path) for state, path in self.paths.items()}
        ranks = {w: k for k, w in enumerate(sorted({p[0] & mask for p in self.paths.values()}))}
        self.paths = {state: ((path[0] >> self.bits << self.bits) | ranks[path[0] & mask] << (self.bits - DIGIT_BITS),
                              1, state) for state, path in self.paths.items()}
        self.past, self.turns, self.chars = past, [], 0

    def finish(self) -> tuple[int, str, str]:
        """(cost, letters, hash of the repaired text) of the best complete path."""
        best = min((weight + (INSERT * count << self.bits)
                    + (_digits([_INSERT] * count) << (self.bits - DIGIT_BITS * (used + count))), used + count, start)
                   for state, (weight, used, start) in self.paths.items() for now, count in INSERTED[state]
                   if now in (NOTHING, ASSISTANT))
        link, digest = self._replay(best)
        parts = []
        while link:
            link, letters = link
            parts.append(letters)
        return best[0] >> self.bits, "".join(reversed(parts)), digest.hexdigest()


class _Conversation:
    """Counts of one conversation's faults, gathered turn by turn."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.search = _Search()
        self.first = self.last = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.role = None

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        if self.role is not None:
            self.illegal += self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        end = text.rstrip(BLANKS)[-1:]
        blank, truncated = not end, not again and end not in ("", ".", "!", "?")
        self.blank += blank
        self.duplicate += again and not blank
        self.truncated += truncated
        self.search.add(role, text, blank or again, truncated)

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.search.finish())


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from turns sorted by conversation; each is dropped once it is finished."""
    names = [field.split()[0] for field in RESULT.split(", ")]
    types = [pa.string() if "string" in field else pa.int64() for field in RESULT.split(", ")]
    now, done = None, []

    def flush():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

    for batch in batches:
        for conv_id, turn, role, text, again in zip(*(batch.column(k).to_pylist() for k in range(5))):
            if now is None or conv_id != now.conv_id:
                if now:
                    done.append(now.result())
                now = _Conversation(conv_id)
            if role is not None:
                now.add(turn, role, text, again)
        if len(done) >= 1000:
            yield flush()
            done = []
    if now:
        done.append(now.result())
        yield flush()


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest edits of every conversation.

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    Conversations named in the conv_id column of ``conversations`` get a row
    even if no turn of theirs is left: zeros, no edits and the hash of an empty
    text. Null roles and texts count as one space, null turns come first, and
    rows of the same turn are taken in the order of role and text. A null
    conv_id is a conversation of its own. Empty tables give an empty result.

    Faults, of which a turn's first counts: ``blank``; ``duplicate``, a turn
    whose role and text were there before; ``truncated``, a text that does not
    end in ``.``, ``!`` or ``?``. ``illegal`` counts neighbours whose roles may
    not follow each other, ``gaps`` the turn numbers missing between the first
    and the last. ``audit`` has a letter for each edit: Keep, Rerole, Delete or
    Insert.

    One conversation is read in order by one task, since its text hash can only
    be computed that way, but only a few of its turns are in memory at a time.
    """
    blank = F.lit(" ")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    if conversations is not None:
        none = F.lit(None)
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().select(
            "conv_id", none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text")))
    # All steps share one shuffle: equal turns of a conversation are in its partition too.
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return (rows.repartition("conv_id").withColumn("again", F.row_number().over(earlier) > 1)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
            .mapInArrow(_repaired, RESULT))

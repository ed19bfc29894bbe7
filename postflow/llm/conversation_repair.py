"""Repair the order of speakers in conversations with the cheapest edits.

A sound conversation has one system turn at most, and then user and assistant in
turn.  Every turn is a symbol for its role and its fault.  Re-Pair replaces the
most frequent pair of neighbouring symbols by a rule, again and again, so equal
parts of all conversations become one symbol.  Each rule has one transfer matrix:
for every state before and after it, the least cost and the edits that reach it.
A rule's matrix is the min-plus product of those of its two symbols, so matrices
are made from the bottom up, and once for all conversations that use the rule.
Edits are kept as ropes: an entry only knows in which state its two halves meet.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE = 500  # turns in a row that are solved together; the results of a long conversation's pieces are multiplied
SPACE = " \t\n\x0b\f\r"

# Roles by their first letter, and the faults of a turn.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
SYMBOLS = 16  # 4 * role + fault

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES = 4
FOLLOWING = (2, 2, 3, 2)  # the state after the turn of a user or assistant that is due
DUE = {2: "user", 3: "assistant"}
CLOSING = ("", "II", "I", "")  # turns to insert in each state so that the conversation may end
NEVER = 1 << 40
# Whether a role may follow another one.
_FITS = np.zeros((4, 4), bool)
_FITS[SYSTEM, USER] = _FITS[USER, ASSISTANT] = _FITS[ASSISTANT, USER] = True


class Costs(NamedTuple):
    """What each edit costs; keeping a turn costs nothing."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5  # for a truncated turn that is not deleted


class Matrices(NamedTuple):
    """For each symbol and pair of states: cost, the rank of its edits among those of the symbol, and where its halves meet."""

    cost: np.ndarray
    rank: np.ndarray
    middle: np.ndarray


def turn_edits(symbol: int, costs: Costs) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits of one turn, with insertions before it, between each two states."""
    role, fault = divmod(symbol, 4)
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(STATES):
        state = start
        for inserted in range(STATES):
            ways = [(state, costs.delete, "D")]
            if fault in (SOUND, TRUNCATED):
                more = costs.truncated * (fault == TRUNCATED)
                ways.append((FOLLOWING[state], costs.rerole + more, "R"))
                if role == SYSTEM and state == 0:
                    ways.append((1, more, "K"))
                if role in (USER, ASSISTANT) and FOLLOWING[state] == role + 1:
                    ways.append((role + 1, more, "K"))
            for end, cost, edit in ways:
                way = (cost + costs.insert * inserted, "I" * inserted + edit)
                best[start, end] = min(best.get((start, end), way), way)
            state = FOLLOWING[state]
    return best


def _ranks(code: np.ndarray) -> np.ndarray:
    """How many of each matrix's entries are below each entry."""
    flat = code.reshape(len(code), -1)
    return (flat[:, :, None] > flat[:, None, :]).sum(axis=2).reshape(code.shape)


def re_pair(texts: Sequence[bytes]) -> tuple[list[tuple[int, int]], list[int]]:
    """Rules, each a pair of earlier symbols, and for each non-empty text the symbol that stands for all of it.

    Rule ``i`` makes symbol ``SYMBOLS + i``.  While a pair of neighbours occurs twice, the most frequent one becomes a rule.
    """
    symbol = [s for text in texts for s in (*text, -1)]
    after, before = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for i, pair in enumerate(zip(symbol, symbol[1:], strict=False)):
        if min(pair) >= 0:
            places[pair].add(i)
    queue = [(-len(found), pair) for pair, found in places.items() if len(found) > 1]
    heapq.heapify(queue)
    rules: list[tuple[int, int]] = []
    while queue:
        count, pair = heapq.heappop(queue)
        found = places.get(pair, ())
        if len(found) < 2:
            continue
        if len(found) != -count:  # some have been replaced since
            heapq.heappush(queue, (-len(found), pair))
            continue
        made, changed = SYMBOLS + len(rules), set()
        rules.append(pair)
        for i in sorted(found):
            j = after[i]
            if symbol[i] != pair[0] or symbol[j] != pair[1]:
                continue  # the pair overlapped the one before
            left, right = before[i], after[j]
            symbol[i], symbol[j], after[i], before[right] = made, -2, right, i
            if left >= 0 and symbol[left] >= 0:
                places[symbol[left], pair[0]].discard(left)
                places[symbol[left], made].add(left)
                changed.add((symbol[left], made))
            if symbol[right] >= 0:
                places[pair[1], symbol[right]].discard(j)
                places[made, symbol[right]].add(i)
                changed.add((made, symbol[right]))
        places.pop(pair, None)
        for pair in changed:
            if len(places[pair]) > 1:
                heapq.heappush(queue, (-len(places[pair]), pair))

    known = {pair: SYMBOLS + i for i, pair in enumerate(rules)}
    tops, i = [], 0
    for text in texts:
        rest, at = [], i
        while symbol[at] != -1:
            rest.append(symbol[at])
            at = after[at]
        while len(rest) > 1:  # what is left is joined in pairs
            pairs = list(zip(rest[::2], rest[1::2], strict=False))
            for pair in pairs:
                if pair not in known:
                    known[pair] = SYMBOLS + len(rules)
                    rules.append(pair)
            rest = [known[pair] for pair in pairs] + rest[len(rest) & ~1 :]
        tops.append(rest[0])
        i += len(text) + 1
    return rules, tops


class Repairs:
    """The cheapest edits of each text between all states."""

    def __init__(self, texts: Sequence[bytes], costs: Costs):
        self.rules, self.tops = re_pair(texts)
        n = SYMBOLS + len(self.rules)
        self.matrices = m = Matrices(*(np.full((n, STATES, STATES), x) for x in (NEVER, 0, 0)))
        self.edits: dict[tuple[int, int, int], str] = {}
        for symbol in range(SYMBOLS):
            best = turn_edits(symbol, costs)
            order = sorted({edit for _, edit in best.values()})
            for (i, j), (cost, edit) in best.items():
                m.cost[symbol, i, j], m.rank[symbol, i, j] = cost, order.index(edit)
                self.edits[symbol, i, j] = edit
        level = [0] * n
        for i, (a, b) in enumerate(self.rules, SYMBOLS):
            level[i] = 1 + max(level[a], level[b])
        levels = np.array(level)
        pairs = np.array(self.rules, np.int64).reshape(-1, 2)
        for one in range(1, int(levels.max()) + 1):
            made = np.flatnonzero(levels == one)
            self._multiply(made, *pairs[made - SYMBOLS].T)

    def _multiply(self, made: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Two texts of equal cost are in the order of their first halves, and then of their second ones."""
        cost, rank, middle = self.matrices
        key = (cost[left][:, :, :, None] + cost[right][:, None]) << 8 | rank[left][:, :, :, None] << 4 | rank[right][:, None]
        least = key.min(axis=2)
        cost[made], rank[made], middle[made] = np.minimum(least >> 8, NEVER), _ranks(least & 255), key.argmin(axis=2)

    def between(self, symbol: int, i: int, j: int) -> str:
        """The edits of an entry."""
        found = self.edits.get((symbol, i, j))
        if found is None:
            k = int(self.matrices.middle[symbol, i, j])
            a, b = self.rules[symbol - SYMBOLS]
            found = self.edits[symbol, i, j] = self.between(a, i, k) + self.between(b, k, j)
        return found

    def matrix(self, text: int) -> tuple[list[int], list[str | None]]:
        """All entries of a text's matrix in a row; where no edits lead from one state to the other, these are None."""
        top = self.tops[text]
        costs = self.matrices.cost[top].ravel().tolist()
        return costs, [self.between(top, *divmod(k, STATES)) if c < NEVER else None for k, c in enumerate(costs)]


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with nulls as single spaces and the columns that put them in order."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumns({"head": F.substring("text", 1, 100), "name": F.xxhash64("text"), "name_2": F.xxhash64(F.lit(1), "text")})


ORDER = ["turn", "role", "head", "name", "name_2"]


def _solved_pieces(costs: Costs):
    """The matrix and the counts of each conversation's pieces, from turns in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for nth, batch in enumerate(batches):
            if not len(batch):
                continue
            n, at = len(batch), np.arange(len(batch))
            conv = batch.column("conv_id").dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            new = np.r_[True, conv[1:] != conv[:-1]]
            first = np.flatnonzero(new | ((at - np.maximum.accumulate(np.where(new, at, 0))) % PIECE == 0))
            new = np.zeros(n, bool)
            new[first] = True

            symbols = batch.column("symbol").to_numpy(zero_copy_only=False).astype(np.uint8)
            role, fault = symbols >> 2, symbols & 3
            wrong = ~new & ~_FITS[np.r_[0, role[:-1]], role]
            turn = batch.column("turn")
            known = turn.is_valid().to_numpy(zero_copy_only=False)
            turn = turn.fill_null(0).to_numpy(zero_copy_only=False)
            other = known & (new | np.r_[True, ~known[:-1] | (turn[1:] != turn[:-1])])
            counts = [np.add.reduceat(x.astype(np.int64), first) for x in (other, fault == BLANK, fault == DUPLICATE, fault == TRUNCATED, wrong)]
            last = np.r_[first[1:], n] - 1
            least = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), first)
            has = known[last]  # nulls come first

            data, cuts = symbols.tobytes(), [*first.tolist(), n]
            texts = [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
            distinct = {text: i for i, text in enumerate(dict.fromkeys(texts))}
            repairs = Repairs(list(distinct), costs)
            solved = [repairs.matrix(i) for i in range(len(distinct))]
            made = [
                batch.column("conv_id").take(pa.array(first)), pa.array([part] * len(first)), pa.array((nth << 32) + first),
                pa.array(least, mask=~has), pa.array(turn[last], mask=~has), *map(pa.array, counts), pa.array(role[first].astype(np.int32)), pa.array(role[last].astype(np.int32)),
                pa.array([solved[distinct[t]][0] for t in texts], pa.list_(pa.int64())), pa.array([solved[distinct[t]][1] for t in texts], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(made, [x.split()[0] for x in _PIECE_COLUMNS])

    return run


_PIECE_COLUMNS = [
    "conv_id", "part long", "nth long", "low long", "high long", "n_turns long", "blank long", "duplicate long", "truncated long", "illegal long",
    "first_role int", "last_role int", "costs array<long>", "edits array<string>",
]


def _plans(costs: Costs):
    """One row for each conversation from its pieces in order."""

    def finished(conv: object, state: list, counts: list[int], low: int | None, high: int | None) -> tuple:
        cost, audit = min((x[0] + costs.insert * len(end), x[1] + end) for x, end in zip(state, CLOSING, strict=True) if x)
        gaps = high - low + 1 - counts[0] if high is not None else 0
        return (conv, gaps, *counts[1:], cost, audit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, counts, low, high, role = None, None, [], None, None, None
        kind = None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            types = [kind, *[pa.int64()] * 6, pa.string()]
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [x.split()[0] for x in _PLAN_COLUMNS])

        for batch in batches:
            kind, out = batch.schema.field("conv_id").type, []
            for piece in batch.to_pylist():
                if state is None or piece["conv_id"] != conv:
                    if state is not None:
                        out.append(finished(conv, state, counts, low, high))
                    conv, state, counts, low, high, role = piece["conv_id"], [(0, ""), None, None, None], [0] * 5, None, None, None
                counts = [a + piece[k] for a, k in zip(counts, ("n_turns", "blank", "duplicate", "truncated", "illegal"), strict=True)]
                if role is not None:
                    counts[4] += not _FITS[role, piece["first_role"]]
                if piece["high"] is not None:
                    counts[0] -= high is not None and high == piece["low"]
                    low, high = piece["low"] if low is None else low, piece["high"]
                role = piece["last_role"]
                ways: list[list] = [[] for _ in range(STATES)]
                for k, (cost, edits) in enumerate(zip(piece["costs"], piece["edits"], strict=True)):
                    i, j = divmod(k, STATES)
                    if state[i] and edits is not None:
                        ways[j].append((state[i][0] + cost, state[i][1], edits))
                state = [(w[0], w[1] + w[2]) if w else None for w in (min(x, default=None) for x in ways)]
            yield table(out)
        if state is not None:
            yield table([finished(conv, state, counts, low, high)])

    return run


_PLAN_COLUMNS = ["conv_id", "gaps long", "blank long", "duplicate long", "truncated long", "illegal long", "cost long", "audit string"]


def repair_plans(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """How to repair each conversation: ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; nulls in the last two count as a single space.  Turns are in
    order of ``turn``, null first; equal ones in order of role and text.  A turn is blank if it has no visible character, a
    duplicate if its conversation had the same role and text before, or else truncated if it does not end in ``.``, ``!`` or
    ``?``.  ``gaps`` counts the numbers missing between the smallest and the largest ``turn``, ``illegal`` the neighbours
    that are not system-user, user-assistant or assistant-user.

    ``audit`` has a letter for each edit in order: K keeps a turn, R gives it the role that is due, D deletes it, and I
    inserts an empty turn with the role that is due.  Blank and duplicate turns are deleted.  Of several cheapest ways, the
    one that comes first in the alphabet is taken.  Only the first letter of a role counts.
    """
    rows = _marked(turns)
    ending = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(ending == "", BLANK).when(ending.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    letter = F.substring("role", 1, 1)
    role = F.when(letter == "s", SYSTEM).when(letter == "u", USER).when(letter == "a", ASSISTANT).otherwise(OTHER)
    rows = rows.select("conv_id", *ORDER, fault.alias("fault"), role.alias("kind"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "name", "name_2").orderBy(F.asc_nulls_first("turn"))) > 1
    rows = rows.withColumn("fault", F.when((F.col("fault") != BLANK) & seen, DUPLICATE).otherwise(F.col("fault")))
    rows = rows.withColumn("symbol", F.col("kind") * 4 + F.col("fault"))
    # A long conversation may lie in several of these ranges.
    rows = rows.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER).select("conv_id", "turn", "symbol")
    kind = dict(rows.dtypes)["conv_id"]
    pieces = rows.mapInArrow(_solved_pieces(costs), ", ".join([f"conv_id {kind}", *_PIECE_COLUMNS[1:]]))
    pieces = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "part", "nth")
    return pieces.mapInArrow(_plans(costs), ", ".join([f"conv_id {kind}", *_PLAN_COLUMNS[1:]]))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns; each conversation's edits come before its turns."""
    conv, audit, at, state, place = None, "", 0, 0, 0
    for batch in batches:
        out: list[tuple] = []

        def due() -> None:
            nonlocal at, state, place
            while audit[at : at + 1] == "I":
                state = FOLLOWING[state]
                out.append((conv, place, DUE[state], ""))
                at, place = at + 1, place + 1

        for name, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not is_turn:
                conv, audit, at, state, place = name, text, 0, 0, 0
            else:
                edit = audit[at]
                at += 1
                if edit != "D":
                    state = 1 if edit == "K" and role[:1] == "s" else FOLLOWING[state]
                    out.append((conv, place, role if edit == "K" else DUE[state], text))
                    place += 1
            due()  # insertions directly after a turn come before the next one
        columns = list(zip(*out, strict=True)) or [()] * 4
        types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "place", "role", "text"])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits of ``repair_plans``: ``(conv_id, place, role, text)``.

    Places count from 0.  A conversation's turns follow each other in one partition in this order; they are read and
    written as a stream, so a conversation may be of any length.  One whose turns are all deleted has no rows.
    """
    rows = _marked(turns).withColumn("is_turn", F.lit(True))
    heads = plans.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    rows = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *ORDER)
    return rows.select("conv_id", "is_turn", "role", "text").mapInArrow(_apply, f"conv_id {dict(rows.dtypes)['conv_id']}, place long, role string, text string")

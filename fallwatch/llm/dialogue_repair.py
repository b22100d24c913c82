"""Cheapest repair of damaged dialogues, so that they read ``system? (user assistant)+``.

A message is faulty if it is blank, repeats an earlier one of its dialogue or stops in the middle of a sentence.
Edits are Keep (free), Rerole (3), Delete (4) and Insert (3, an empty message); blank and repeated messages must go,
and a message that stops midway costs 3 more if it stays.  Of equally cheap repairs the one whose edit initials come
first in ASCII order is taken.

The order of roles is an automaton of four states, and a message is a min-plus matrix of the costs between them.
Equal messages in a row are one run, whose matrix comes from cached binary powers.  Matrices of neighbouring pieces
multiply, so a dialogue of any length is cut into blocks of at most ``2**BLOCK_BITS`` messages, which are solved in
different tasks:

1. every block gives its matrix; 2. the matrices behind a block give the cost of each state it can end in;
3. every block walks from each state it can start in; 4. the walks are chained, and the one that holds is unrolled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallwatch.session import scratch_path
from fallwatch.sources.sinks import store

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK_BITS = 12
_SPACE = r"\x20\x09-\x0D"
_NEVER = 1 << 60

# States: nothing yet, after the system message, after a user's, after an assistant's.
_STATES = range(4)
_NEXT = (2, 2, 3, 2)
_AFTER_ALL = (0, 2 * INSERT, INSERT, 0)
_ORDERLY = {"su", "ua", "au"}


def _choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a message other than insertion, in ASCII order: initial, cost and next state.

    A symbol is the role's initial for sound messages, in upper case for truncated ones, and ``x`` for those that must go.
    """
    found = [("D", DELETE, state)]
    if symbol == "x":
        return found
    extra = TRUNCATED if symbol.isupper() or symbol == "+" else 0
    role = symbol.lower()
    if (role, state) == ("s", 0):
        found.append(("K", extra, 1))
    elif role == ("a" if state == 2 else "u"):
        found.append(("K", extra, _NEXT[state]))
    return [*found, ("R", REROLE + extra, _NEXT[state])]


def _times(a: tuple, b: tuple) -> tuple:
    """Min-plus product of two matrices."""
    return tuple(tuple(min(a[x][k] + b[k][y] for k in _STATES) for y in _STATES) for x in _STATES)


def _before(matrix: tuple, after: tuple) -> tuple:
    """Least cost from each state, given the costs behind the matrix."""
    return tuple(min(c + v for c, v in zip(row, after)) for row in matrix)


@lru_cache(maxsize=None)
def _power(symbol: str, bit: int) -> tuple:
    """Matrix of ``2**bit`` equal messages, with insertions before each."""
    if bit:
        half = _power(symbol, bit - 1)
        return _times(half, half)
    rows = []
    for start in _STATES:
        costs, state, spent = [_NEVER] * 4, start, 0
        for _ in range(3):
            for _, cost, end in _choices(symbol, state):
                costs[end] = min(costs[end], spent + cost)
            state, spent = _NEXT[state], spent + INSERT
        rows.append(tuple(costs))
    return tuple(rows)


def _run_matrices(symbol: str, length: int) -> Iterator[tuple]:
    return (_power(symbol, bit) for bit in range(length.bit_length()) if length >> bit & 1)


@lru_cache(maxsize=1 << 14)
def block_matrix(symbols: str) -> tuple:
    """Costs from every state before ``symbols`` to every state after them."""
    total = tuple(tuple(0 if x == y else _NEVER for y in _STATES) for x in _STATES)
    for symbol, run in groupby(symbols):
        for matrix in _run_matrices(symbol, len(list(run))):
            total = _times(total, matrix)
    return total


@lru_cache(maxsize=1 << 14)
def walk(symbols: str, after: tuple, start: int, last: bool) -> tuple[str, str, int]:
    """Cheapest edits from state ``start``: their initials, the initial of each resulting role, and the end state.

    ``after`` has the cost behind the block from each state; the ``last`` block also makes the final insertions.
    Deleted messages have ``-`` as their role.
    """
    runs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
    behind = [after]
    for symbol, length in reversed(runs):
        costs = behind[-1]
        for matrix in _run_matrices(symbol, length):
            costs = _before(matrix, costs)
        behind.append(costs)
    edits, roles, state = [], [], start

    def insert() -> int:
        edits.append("I")
        roles.append("??ua"[_NEXT[state]])
        return _NEXT[state]

    for (symbol, length), costs in zip(runs, behind[-2::-1]):
        left = [costs]
        for _ in range(length):
            left.append(_before(_power(symbol, 0), left[-1]))
        for k in range(length, 0, -1):
            while True:
                found = [(edit, end) for edit, cost, end in _choices(symbol, state)
                         if cost + left[k - 1][end] == left[k][state]]
                if found and found[0][0] == "D" or INSERT + left[k][_NEXT[state]] != left[k][state]:
                    break
                state = insert()
            edit, end = found[0]
            edits.append(edit)
            roles.append("-" if edit == "D" else "?sua"[end])
            state = end
    while last and state in (1, 2):
        state = insert()
    return "".join(edits), "".join(roles), state


def _map(rows: DataFrame, schema: str, one) -> DataFrame:
    """Apply ``one`` to every row (a dictionary); it gives the resulting rows."""
    kinds = rows.sparkSession.createDataFrame([], schema).schema
    names = kinds.names

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        made = to_arrow_schema(kinds)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                found = [dict(zip(names, x)) for row in batch.slice(first, 256).to_pylist() for x in one(row)]
                yield pa.RecordBatch.from_pylist(found, schema=made)

    return rows.mapInArrow(each, schema)


def _summary(row: dict) -> Iterator[tuple]:
    initials = [x["initial"] for x in row["messages"]]
    illegal = sum(a + b not in _ORDERLY for a, b in zip(initials, initials[1:]))
    matrix = block_matrix("".join(x["symbol"] for x in row["messages"]))
    yield row["conv_id"], row["block"], [c for line in matrix for c in line], illegal, initials[0], initials[-1]


def _costs_behind(row: dict) -> Iterator[tuple]:
    """For each block of a dialogue: the costs behind it, and the whole dialogue's cost and disorder in its first block."""
    after, found = _AFTER_ALL, []
    for block in reversed(row["blocks"]):
        found.append((block["block"], list(after)))
        cells = block["matrix"]
        after = _before(tuple(tuple(cells[k:k + 4]) for k in range(0, 16, 4)), after)
    illegal = sum(b["illegal"] for b in row["blocks"]) + sum(
        a["final"] + b["first"] not in _ORDERLY for a, b in zip(row["blocks"], row["blocks"][1:]))
    for k, (block, costs) in enumerate(reversed(found)):
        yield block, costs, k == len(found) - 1, *((after[0], illegal) if k == 0 else (0, 0))


def _ends(row: dict) -> Iterator[tuple]:
    symbols, after = "".join(x["symbol"] for x in row["messages"]), tuple(row["after"])
    yield row["conv_id"], row["block"], [walk(symbols, after, s, row["is_last"])[2] for s in _STATES]


def _starts(row: dict) -> Iterator[tuple]:
    state = 0
    for block in row["blocks"]:
        yield block["block"], state
        state = block["ends"][state]


def _unrolled(row: dict) -> Iterator[tuple]:
    edits, roles, _ = walk("".join(x["symbol"] for x in row["messages"]), tuple(row["after"]), row["start"], row["is_last"])
    places = iter(x["place"] for x in row["messages"])
    for step, (edit, role) in enumerate(zip(edits, roles)):
        new = {"u": "user", "a": "assistant"}.get(role) if edit in "IR" else None
        yield row["conv_id"], row["block"], step, edit, None if edit == "I" else next(places), new


def _in_order(messages: DataFrame) -> DataFrame:
    """The stored messages with their ``place`` in the order of dialogue and turn (nulls first).

    Range partitions split a long dialogue as well.  Messages of one turn follow by role and text.
    """
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    # Range bounds are drawn from a sample of the keys, so these hold only the start of each text.
    placed = (messages.select("conv_id", "turn", "role", "text")
              .repartitionByRange(*order[:3], F.substring("text", 1, 16).asc_nulls_first())
              .sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    return store(placed, scratch_path(messages.sparkSession, "dialogue-messages"))


def find_faults(placed: DataFrame) -> DataFrame:
    """``place``, ``conv_id``, ``turn``, role ``initial`` and first ``fault`` (or null) of every placed message."""
    text = F.coalesce("text", F.lit(""))
    marked = placed.select(
        "place", "conv_id", "turn", "role", F.md5(text.cast("binary")).alias("digest"),
        F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"),
        (~text.rlike(f"[^{_SPACE}]")).alias("blank"), (~text.rlike(rf"[.!?][{_SPACE}]*\z")).alias("truncated"))
    # Least places are combined before the shuffle, so a message that many dialogues or rows share stays cheap.
    first = marked.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select(
        "place", F.lit(True).alias("is_first"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("is_first").isNull(), "duplicate")
             .when(F.col("truncated"), "truncated"))
    return marked.join(first, "place", "left").select("place", "conv_id", "turn", "initial", fault.alias("fault"))


def repair_dialogues(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every dialogue of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns the edits and a report.  The edits are rows (``conv_id``, ``block``, ``step``, ``edit``, ``role``, ``text``)
    in the order of block and step; all but those with edit ``D`` are the repaired dialogue.  The report has a row
    for each dialogue: ``gaps`` in its turn numbers, the number of ``blank``, ``duplicate`` and ``truncated`` messages,
    of neighbours in ``illegal`` order, and the ``cost`` of the repair.

    A null text is blank, a null role is no known role, messages without a turn come first, and all messages
    without a ``conv_id`` are one dialogue.  Other columns are ignored.
    """
    spark = messages.sparkSession
    placed = _in_order(messages)
    faults = store(find_faults(placed), scratch_path(spark, "dialogue-faults"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
              .when(F.col("fault") == "truncated", F.translate(F.upper(role), "-", "+")).otherwise(role))
    blocks = store(
        faults.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("part"))
        .agg(F.min("place").alias("block"), F.array_sort(F.collect_list(F.struct(
            "place", symbol.alias("symbol"), role.alias("initial")))).alias("messages")).drop("part"),
        scratch_path(spark, "dialogue-blocks"))

    def by_dialogue(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", *columns))).alias("blocks"))

    summaries = _map(blocks, "conv_id long, block long, matrix array<long>, illegal long, first string, final string", _summary)
    behind = store(_map(by_dialogue(summaries, "matrix", "illegal", "first", "final"),
                        "block long, after array<long>, is_last boolean, cost long, illegal long", _costs_behind),
                   scratch_path(spark, "dialogue-costs"))
    solved = blocks.join(behind.select("block", "after", "is_last"), "block")
    ends = _map(solved, "conv_id long, block long, ends array<int>", _ends)
    starts = _map(by_dialogue(ends, "ends"), "block long, start int", _starts)
    steps = _map(solved.join(starts, "block"),
                 "conv_id long, block long, step int, edit string, place long, new_role string", _unrolled)
    edits = steps.join(placed.select("place", "role", "text"), "place", "left").select(
        "conv_id", "block", "step", "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))

    costs = blocks.select("conv_id", "block").join(behind, "block").groupBy("conv_id").agg(
        F.sum("cost").alias("cost"), F.sum("illegal").alias("illegal"))
    counts = faults.groupBy(F.col("conv_id").alias("_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    report = counts.join(costs, F.col("_id").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return edits, report

"""Repair of the turn structure of conversations at the least cost.

A conversation should be an optional system turn and then pairs of a user's and
an assistant's turn.  Its turns are aligned to the letters of such a target,
``s?(ua)+``, as in Wagner-Fischer edit distance: a turn is kept or given another
role, which takes one letter, or deleted, which takes none, and a letter may be
filled by an inserted turn.  All feasible target lengths are aligned side by
side, since the targets are prefixes of one another.  What lies outside a band
is left out (Ukkonen): the cheapest alignment so far can follow the rest of any
other for one insertion and one deletion more, so what is dearer by more than
that can't win.  Of equally cheap repairs, the one whose edits come first in
ASCII order is taken.

Turns are sorted over all tasks, so a very long conversation is spread over
many.  It is cut into pieces of bounded length, and each piece is aligned from
every letter the target may have reached before it; joining the pieces then only
takes those few costs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizreg.llm.sizing import tasks_for
from bizreg.session import shared_dir

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: How much dearer than the cheapest alignment one may be that can still win.
BAND = COSTS[INSERT] + COSTS[DELETE]
#: What a truncated turn costs on top if it stays.
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}
#: Most turns aligned at once, and bytes of turns per task.
PIECE_TURNS = 1024
TASK_BYTES = 32 << 20

#: How far a target may have been written: not at all, or up to a letter.
START, SYSTEM, USER, ASSISTANT = "-sua"
#: Turns missing if a conversation ended there.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
Alignments = dict[str, tuple[int, str]]

_BLANK = r"^[\x20\x09-\x0D]*$"
_ENDED = r"[.!?][\x20\x09-\x0D]*$"

_PIECES = (
    "conv_id long, piece long, turns array<struct<turn:long,role:string,text:string,fault:string>>, "
    "ways array<struct<before:string,after:string,cost:long,edits:string>>"
)
_CHOSEN = "conv_id long, piece long, before string, edits string"
REPAIRED = "conv_id long, place long, edit string, turn long, given_role string, role string, text string, fault string, cost long"
#: More than the edits of one piece.
PIECE_PLACES = 4 * PIECE_TURNS


@lru_cache(maxsize=100_000)
def align(turns: str, before: str) -> Alignments:
    """Cheapest edits of some turns for each letter the target may reach.

    ``turns`` has two characters a turn: the initial of its role, and ``x`` if
    it must go, ``t`` if it is truncated, else a space.  ``before`` is the
    letter reached before them.  No turn is inserted after the last one.
    """
    # Alignments by target: whether it has a system turn, and its other letters.
    lengths = {START: (False, 0), SYSTEM: (True, 0), USER: (False, 1), ASSISTANT: (False, 2)}
    best = {lengths[before]: (0, "")}

    def offer(to: dict, target: tuple[bool, int], cost: int, edits: str) -> None:
        if target not in to or (cost, edits) < to[target]:
            to[target] = (cost, edits)

    for initial, state in zip(turns[::2], turns[1::2], strict=True):
        bound = min(cost for cost, _ in best.values()) + BAND
        for (system, length), (cost, edits) in list(best.items()):
            while (cost := cost + COSTS[INSERT]) <= bound:
                edits, length = edits + INSERT, length + 1
                offer(best, (system, length), cost, edits)
        after: dict = {}
        for (system, length), (cost, edits) in best.items():
            offer(after, (system, length), cost + COSTS[DELETE], edits + DELETE)
            if state == "x":
                continue
            stays = cost + TRUNCATED_COST * (state == "t")
            if initial == SYSTEM and not system and not length:
                offer(after, (True, 0), stays + COSTS[KEEP], edits + KEEP)
            if initial == (ASSISTANT if length % 2 else USER):
                offer(after, (system, length + 1), stays + COSTS[KEEP], edits + KEEP)
            offer(after, (system, length + 1), stays + COSTS[REROLE], edits + REROLE)
        bound = min(cost for cost, _ in after.values()) + BAND
        best = {target: way for target, way in after.items() if way[0] <= bound}
    reached: Alignments = {}
    for (system, length), way in best.items():
        letter = (USER if length % 2 else ASSISTANT) if length else SYSTEM if system else START
        offer(reached, letter, *way)
    return reached


def close(reached: Alignments) -> tuple[int, str]:
    """The cheapest way to end a conversation, by inserting what is missing."""
    return min((cost + MISSING[at] * COSTS[INSERT], edits + MISSING[at] * INSERT) for at, (cost, edits) in reached.items())


def _signature(turns: list[dict]) -> str:
    state = {"blank": "x", "duplicate": "x", "truncated": "t", None: " "}
    return "".join((t["role"] or "?")[:1] + state[t["fault"]] for t in turns)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, list[dict], bool]]:
    """Turns of one conversation after the other, at most ``PIECE_TURNS`` at
    once, and whether the conversation is known to be whole."""
    held: list[dict] = []
    first, cut = True, False
    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["conv_id"] != held[0]["conv_id"] or len(held) == PIECE_TURNS):
                ends = row["conv_id"] != held[0]["conv_id"]
                yield held[0]["conv_id"], held, ends and not first and not cut
                first, cut, held = first and not ends, not ends, []
            held.append(row)
    if held:
        yield held[0]["conv_id"], held, False


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of conversations in order, and the ways to repair each.

    A conversation at the edge of a task may go on in the next one.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("piece", pa.int64()),
        ("turns", pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())]))),
        ("ways", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])))])
    number, rows, size = TaskContext.get().partitionId() << 32, [], 0
    for conv_id, turns, whole in _runs(batches):
        signature = _signature(turns)
        if whole:
            cost, edits = close(align(signature, START))
            ways = [{"before": START, "after": None, "cost": cost, "edits": edits}]
        else:
            ways = [{"before": b, "after": a, "cost": cost, "edits": edits}
                    for b in (START, SYSTEM, USER, ASSISTANT) for a, (cost, edits) in align(signature, b).items()]
        rows.append({"conv_id": conv_id, "piece": number, "turns": turns, "ways": ways})
        number, size = number + 1, size + len(turns)
        if size >= PIECE_TURNS:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _join_pieces(pieces: pa.Table) -> pa.Table:
    """The edits of each piece of one conversation that make the cheapest repair."""
    order = pieces.take(pc.sort_indices(pieces["piece"])).to_pylist()
    reached, links = {START: (0, 0)}, []
    for piece in order:
        after: dict = {}
        for way in piece["ways"]:
            if way["before"] in reached:
                cost, rank = reached[way["before"]]
                offer = (cost + way["cost"], rank, way["edits"], way["before"])
                after[way["after"]] = min(after.get(way["after"], offer), offer)
        # Equal edits so far get equal ranks, so whole strings are never compared.
        ranks = {edits: i for i, edits in enumerate(sorted({o[1:3] for o in after.values()}))}
        links.append({a: (o[3], o[2]) for a, o in after.items()})
        reached = {a: (o[0], ranks[o[1:3]]) for a, o in after.items()}
    at = min(reached, key=lambda a: (reached[a][0] + COSTS[INSERT] * MISSING[a], reached[a][1]))
    ending, chosen = MISSING[at] * INSERT, []
    for piece, link in zip(reversed(order), reversed(links), strict=True):
        at, edits = link[at]
        chosen.append({"conv_id": piece["conv_id"], "piece": piece["piece"], "before": at, "edits": edits + ending})
        ending = ""
    return pa.Table.from_pylist(chosen, schema=pa.schema([
        ("conv_id", pa.int64()), ("piece", pa.int64()), ("before", pa.string()), ("edits", pa.string())]))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every edit of the pieces."""
    for batch in batches:
        rows = []
        for piece in batch.to_pylist():
            at, turns = piece["before"], iter(piece["turns"])
            for place, edit in enumerate(piece["edits"], piece["piece"] * PIECE_PLACES):
                given = {"turn": None, "role": None, "text": "", "fault": None} if edit == INSERT else next(turns)
                role, text, cost = given["role"], given["text"], COSTS[edit]
                if edit == DELETE:
                    role = text = None
                else:
                    at = SYSTEM if edit == KEEP and role[0] == SYSTEM else ASSISTANT if at == USER else USER
                    role = role if edit == KEEP else ROLES[at]
                    cost += TRUNCATED_COST * (given["fault"] == "truncated")
                rows.append((piece["conv_id"], place, edit, given["turn"], given["role"], role, text, given["fault"], cost))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if kind == "long" else pa.string())
                 for c, kind in zip(zip(*rows, strict=True), (c.split()[1] for c in REPAIRED.split(", ")), strict=True)],
                [c.split()[0] for c in REPAIRED.split(", ")])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in (conv_id, turn, role, text).

    Returns one row per edit, in the order of ``place``: ``edit`` is K (keep),
    R (rerole to user or assistant), D (delete) or I (insert a turn without
    text); ``role`` and ``text`` are the repaired turn, null where deleted.
    ``fault`` is the first that the given turn has: blank, duplicate (an earlier
    turn has the same role and text) or truncated (it doesn't end in ``.``,
    ``!`` or ``?``).  Blank and duplicate turns are always deleted.

    Turns count in the order of ``turn``, nulls first, then of role and text.
    A null text is blank, and a null role must be changed.  Rows without a
    ``conv_id`` are one conversation; other columns are ignored.
    """
    shared_dir(turns.sparkSession)
    given = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    blank = F.coalesce(F.col("text").rlike(_BLANK), F.lit(True))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(blank, "blank").when(seen, "duplicate").when(~F.col("text").rlike(_ENDED), "truncated")
    # Of copies in one place, the first is the one that is no duplicate.
    order = ["conv_id", "turn", "role", "text", F.coalesce(F.col("fault") == "duplicate", F.lit(False))]
    pieces = (
        given.withColumn("fault", fault).repartitionByRange(tasks_for(given, TASK_BYTES), "conv_id", "turn")
        .sortWithinPartitions(*order).mapInArrow(_cut, _PIECES).checkpoint()
    )
    way, whole = F.get("ways", F.lit(0)), F.get("ways.after", F.lit(0)).isNull()
    chosen = pieces.where(~whole).select("conv_id", "piece", "ways").groupBy("conv_id").applyInArrow(_join_pieces, _CHOSEN)
    columns = ["conv_id", "piece", "turns", "before", "edits"]
    settled = pieces.where(whole).select("conv_id", "piece", "turns", way["before"].alias("before"), way["edits"].alias("edits"))
    joined = pieces.where(~whole).select("conv_id", "piece", "turns").join(chosen.drop("conv_id"), "piece").select(*columns)
    return settled.unionByName(joined).mapInArrow(_edited, REPAIRED)

"""Repair the roles of conversations at the least cost and render them.

A legal conversation opens with an optional system turn and then alternates
between user and assistant, who has the last word.  Every given turn keeps its
text; it may be merged into the turn before it, get another role, or have an
empty turn inserted before it.  Dynamic programming over the automaton of
legal turns finds the cheapest repair.

Turns are sorted and dealt by range, so a conversation of any length may span
several tasks.  The cost of a stretch of turns is a small table from the role
before it to the role at its end; the tables of the stretches at the borders
of tasks (two per task) are chained first, which fixes the roles at the
borders, and then each stretch is repaired on its own.

The result has one row per turn; a conversation's rendering is its pieces in
order of ``position``, which counts its turns from 0.  Defined results: a null
or unknown role takes any role at the cost of ``NAMING``; a null text is empty;
turns without a number come first; turns with the same number are in order of
the given role and then of the text's SHA-256, so the result does not depend on
how the input is split; turns without a conversation id form one.
"""

from __future__ import annotations

from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.batches import map_batches, whole_text
from panelcast.session import cut_lineage

ROLES = ("start", "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, NAMING, RELABEL, INSERT = 1.0, 1.0, 2.0, 3.0
NEVER = float("inf")
HEAD, END = "<|{}|>\n", "<|end|>\n"


def inserted_between(before: int, role: int) -> tuple[int, ...] | None:
    """The fewest empty turns that make ``role`` legal after ``before``."""
    paths = [((), before)]
    for _ in range(len(ROLES)):
        for path, last in paths:
            if role in FOLLOWS[last]:
                return path
        paths = [((*path, after), after) for path, last in paths for after in FOLLOWS[last]]
    return None


def _step(given: int | None, before: int, role: int) -> tuple[float, str]:
    """Cost and way of giving a turn a role after another."""
    naming = 0.0 if given == role else NAMING if given is None else RELABEL
    added = inserted_between(before, role)
    ways = [(MERGE, "merge")] if before == role else []
    if added is not None:
        ways.append((INSERT * len(added), "insert" if added else "keep"))
    cost, way = min(ways, default=(NEVER, ""))
    return cost + naming, way


#: For each given role (None: unknown), costs from the role before to the role taken.
STEPS = {g: [[_step(g, b, r) for r in range(4)] for b in range(4)] for g in (None, SYSTEM, USER, ASSISTANT)}
COSTS = {g: np.array([[cost for cost, _ in row] for row in rows]) for g, rows in STEPS.items()}
#: Cost of ending after each role.
ENDING = np.array([NEVER if r == START else 0.0 if r == ASSISTANT else INSERT * (1 + len(inserted_between(r, ASSISTANT))) for r in range(4)])


def role_number(name: str | None) -> int | None:
    name = (name or "").strip().lower()
    return ROLES.index(name) if name in ROLES[1:] else None


def stretch_costs(given: list[int | None]) -> np.ndarray:
    """Least costs of a stretch of turns, from the role before it to its last role."""
    total = COSTS[given[0]]
    for g in given[1:]:
        total = (total[:, :, None] + COSTS[g][None]).min(axis=1)
    return total


def repair(given: list[int | None], before: int = START, last: int | None = None) -> list[int]:
    """The cheapest roles of a stretch; without ``last`` the conversation ends here."""
    cost, choices = np.full(4, NEVER), []
    cost[before] = 0.0
    for g in given:
        ways = cost[:, None] + COSTS[g]
        choices.append(ways.argmin(axis=0))
        cost = ways.min(axis=0)
    role = int((cost + ENDING).argmin()) if last is None else last
    roles = []
    for choice in reversed(choices):
        roles.append(role)
        role = int(choice[role])
    return roles[::-1]


def border_roles(stretches: list[np.ndarray]) -> list[int]:
    """The last role of each stretch of one conversation, but for the final one."""
    cost, choices = np.full(4, NEVER), []
    cost[START] = 0.0
    for table in stretches:
        ways = cost[:, None] + table
        choices.append(ways.argmin(axis=0))
        cost = ways.min(axis=0)
    role, roles = int((cost + ENDING).argmin()), []
    for choice in reversed(choices[1:]):
        role = int(choice[role])
        roles.append(role)
    return roles[::-1]


def rendered(before: int, role: int, way: str, text: str, ends: bool) -> str:
    """A turn's piece of the conversation; each piece closes the turn before it."""
    if way == "merge":
        piece = "\n" + text
    else:
        empty = "".join(HEAD.format(ROLES[r]) + END for r in inserted_between(before, role))
        piece = (END if before != START else "") + empty + HEAD.format(ROLES[role]) + text
    if ends:
        piece += END
        if role != ASSISTANT:
            piece += "".join(HEAD.format(ROLES[r]) + END for r in (*inserted_between(role, ASSISTANT), ASSISTANT))
    return piece


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, position, given_role, role, change, piece`` for every turn of ``conv_id, turn, role, text``."""
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A digest stands for the text, as range bounds are gathered.  The row number only spreads equal turns over tasks.
    order = ["conv_id", "turn", "role", "digest", "row"]
    ordered = cut_lineage(
        turns.select("conv_id", "turn", F.col("role").cast("string").alias("role"), whole_text("text").alias("text"))
        .withColumns({"digest": F.sha2("text", 256), "row": F.monotonically_increasing_id()})
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .drop("digest", "row")
        .withColumn("part", F.spark_partition_id())
    )
    ids = turns.schema["conv_id"].dataType.simpleString()

    def borders(batches):
        rows = [r for b in batches for r in zip(b.column("part").to_pylist(), b.column("conv_id").to_pylist(), b.column("role").to_pylist(), strict=True)]
        groups = [(key, [role_number(r[2]) for r in group]) for key, group in groupby(rows, lambda r: r[:2])]
        found = [(*key, len(given), stretch_costs(given).ravel().tolist()) for key, given in (groups if len(groups) < 2 else [groups[0], groups[-1]])]
        part, conv, length, costs = zip(*found, strict=True) if found else ((), (), (), ())
        columns = [pa.array(part, pa.int32()), pa.array(conv, kind), pa.array(length, pa.int64()), pa.array(costs, pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "conv_id", "length", "costs"])

    kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[ids]
    edges = map_batches(ordered.select("part", "conv_id", "role"), borders, f"part int, conv_id {ids}, length bigint, costs array<double>").collect()
    known: dict[tuple, tuple[int, int | None, int]] = {}
    for conv, group in groupby(sorted(edges, key=lambda r: r.part), lambda r: r.conv_id):
        group = list(group)
        ends = [*border_roles([np.array(r.costs).reshape(4, 4) for r in group]), None]
        firsts = accumulate((r.length for r in group), initial=0)
        known |= {(r.part, conv): found for r, *found in zip(group, [START, *ends], ends, firsts, strict=False)}

    def solve(batches):
        table = pa.Table.from_batches(list(batches), schema=None) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        part, convs, given, texts = table.column("part")[0].as_py(), *(table.column(c).to_pylist() for c in ("conv_id", "role", "text"))
        positions, roles, changes, pieces = [], [], [], []
        for conv, group in groupby(range(len(convs)), convs.__getitem__):
            rows = list(group)
            before, last, first = known.get((part, conv), (START, None, 0))
            positions.extend(range(first, first + len(rows)))
            named = [role_number(given[i]) for i in rows]
            for i, g, role in zip(rows, named, repair(named, before, last), strict=True):
                way = STEPS[g][before][role][1]
                roles.append(ROLES[role])
                changes.append(way if g == role else "relabel" if way == "keep" else f"relabel, {way}")
                pieces.append(rendered(before, role, way, texts[i], last is None and i == rows[-1]))
                before = role
        out = table.select(["conv_id", "turn"]).append_column("position", pa.array(positions, pa.int64())).append_column("given_role", table.column("role"))
        for name, values in (("role", roles), ("change", changes), ("piece", pieces)):
            out = out.append_column(name, pa.array(values, pa.string()))
        yield from out.to_batches()

    number = turns.schema["turn"].dataType.simpleString()
    return map_batches(ordered, solve, f"conv_id {ids}, turn {number}, position bigint, given_role string, role string, change string, piece string")


def chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of the conversations with its repaired role and rendered text."""
    return repaired_turns(spark.read.parquet(f"{data_dir}/conversations.parquet"))

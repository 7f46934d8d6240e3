"""Repairing the structure of conversations at the least cost, by an auction for shortest paths.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. Repairs keep, delete or re-role a turn, or insert an empty one.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
# What may stand next after nothing, a system turn, a user turn and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
INSERT, REROLE, DELETE, CUT_OFF = 2, 2, 3, 1


@lru_cache(maxsize=1 << 16)
def cheapest_repair(turns: str) -> tuple[int, str, tuple, tuple]:
    """Cost, edits, and for every turn that results its old place (None: inserted) and new role (None: as it was).

    ``turns`` has a letter per turn: x for one that must go, else its role's initial (o: none of s, u
    and a), in upper case where the text is cut off. Of equally cheap repairs the one whose edits read
    first in ASCII order is taken (D, I, K, R).

    Nodes are (turns behind, last role); every node has a price that never exceeds an arc's cost plus
    the price at its other end. From each node, last ones first, a path grows over an arc that meets
    this bound exactly. Where there is none, the node's price rises to the bound and the path shrinks
    by one node. It ends at a node whose price is already known to be its cost to the end. So every
    price settles after a few steps, and long conversations take time in proportion.
    """
    end = len(turns)

    def arcs(node: tuple[int, int]) -> list[tuple[str, int, tuple[int, int]]]:
        place, last = node
        found = [("I", INSERT, (place, FOLLOWS[last]))]
        if place < end:
            turn = turns[place]
            found.append(("D", DELETE, (place + 1, last)))
            if turn != "x":
                extra, role = CUT_OFF * turn.isupper(), turn.lower()
                if role == "s" and last == START:
                    found.append(("K", extra, (place + 1, SYSTEM)))
                elif role == "sua"[FOLLOWS[last] - 1]:
                    found.append(("K", extra, (place + 1, FOLLOWS[last])))
                found.append(("R", REROLE + extra, (place + 1, FOLLOWS[last])))
        return found

    prices: dict[tuple[int, int], int] = {}
    settled = {(end, START), (end, ASSISTANT)}
    for place in range(end, -1, -1):
        for last in (ASSISTANT, USER, SYSTEM, START):
            path = [(place, last)]
            while path[-1] not in settled:
                node = path[-1]
                bound, following = min((cost + prices.get(to, 0), to) for _, cost, to in arcs(node))
                if prices.get(node, 0) < bound:
                    prices[node] = bound
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(following)
            settled.update(path)

    node, edits, places, roles = (0, START), [], [], []
    while node[0] < end or node[1] in (SYSTEM, USER):
        edit, _, following = min(a for a in arcs(node) if prices.get(node, 0) == a[1] + prices.get(a[2], 0))
        edits.append(edit)
        if edit != "D":
            places.append(None if edit == "I" else node[0])
            roles.append(None if edit == "K" else NAMES[following[1]])
        node = following
    return prices.get((0, START), 0), "".join(edits), tuple(places), tuple(roles)


def _repairs(turns: pd.Series) -> pd.DataFrame:
    found = [cheapest_repair(t) for t in turns]
    return pd.DataFrame({"cost": [f[0] for f in found], "edits": [f[1] for f in found],
                         "places": [list(f[2]) for f in found], "roles": [list(f[3]) for f in found]})


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest sound version of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of ``turn`` (nulls first), equal ones by role and text. A null role or
    text counts as one space, a null conv_id is a conversation of its own; other columns are ignored.
    The first fault of a turn counts: blank, duplicate (the same role and text stood earlier) or
    truncated (the last character that isn't white space is none of ``.!?``). Keeping costs 0, a new
    role 2, deleting 3, inserting 2, and a truncated turn that stays 1; blank and duplicate turns must
    go. An empty table gives an empty result.

    Returns conv_id, gaps (numbers missing between the first and last turn), blank, duplicate,
    truncated, illegal (neighbours that may not follow each other), cost, edits (initials of Keep,
    Rerole, Delete, Insert) and turns, the repaired conversation. A conversation becomes one row and
    so has to fit into a task; only one letter per turn goes through Python.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # Dealt by conversation once: both the numbering of equal turns and the grouping use it.
    marked = rows.withColumn("last_mark", F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)).repartition("conv_id").selectExpr(
        "*", "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) AS copy",
    ).selectExpr(
        "*", "substring(role, 1, 1) AS initial",
        "CASE WHEN last_mark = '' THEN 'b' WHEN copy > 1 THEN 'd' WHEN last_mark NOT IN ('.', '!', '?') THEN 't' ELSE '' END AS fault")
    listed = marked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", "initial", "fault"))).alias("old"),
        (F.max("turn") - F.min("turn") + 1).alias("span"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")])
    letters = """array_join(transform(old, t -> CASE
        WHEN t.fault IN ('b', 'd') THEN 'x'
        WHEN t.fault = 't' THEN upper(if(t.initial IN ('s', 'u', 'a'), t.initial, 'o'))
        ELSE if(t.initial IN ('s', 'u', 'a'), t.initial, 'o') END), '')"""
    repairs = F.pandas_udf(_repairs, "cost long, edits string, places array<int>, roles array<string>")
    return listed.withColumn("repair", repairs(F.expr(letters))).selectExpr(
        "conv_id",
        "coalesce(span - size(array_distinct(filter(old.turn, t -> t IS NOT NULL))), 0) AS gaps",
        "blank", "duplicate", "truncated",
        """CAST(size(filter(zip_with(slice(old.initial, 1, size(old) - 1), slice(old.initial, 2, size(old)),
                  (a, b) -> concat(a, b)), pair -> pair NOT IN ('su', 'ua', 'au'))) AS LONG) AS illegal""",
        "repair.cost AS cost", "repair.edits AS edits",
        """zip_with(repair.places, repair.roles, (place, role) -> named_struct(
                  'role', coalesce(role, get(old, place).role), 'text', coalesce(get(old, place).text, ''))) AS turns""")

"""A trie of conversations: which beginnings they share, and what sharing them saves.

A conversation is a row of turn ids, one column for each position, and SQL's
ROLLUP groups these rows by all their beginnings at once. Rows have ``WIDTH``
columns; a longer conversation goes on in further rows, which are grouped
together with the node where the row before them ended.

A node's id is made from the ids and positions of all turns that lead to it.
As these are joined by XOR, the ids at the start of all rows of a conversation
are running aggregates, and no step needs a whole conversation in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.llm.turn_order import in_order
from cinemetrics.plans.common import write_table

WIDTH = 8
SLOTS = range(WIDTH)

# Rows of one conversation whose running aggregates one task computes.
STRETCH = 1024

WORD = r"[^\x20\x09-\x0D]+"

# Nodes of all rows: groups in which the last grouped position is empty belong to shorter conversations.
ROLLUP = """
SELECT * FROM (
  SELECT before_a, before_b, part, {slots}, {width} - bit_count(grouping_id()) AS level, {aggregates}
  FROM {{rows}} GROUP BY before_a, before_b, part, ROLLUP ({slots}))
WHERE level > 0 AND level = {filled}
"""


def turn_ids(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, position, id, words`` of all turns, after a textless one at position 0 for each conversation."""
    identity = F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)
    ids = in_order(turns).select(
        "conv_id", "position", F.unhex(F.substring(identity, 1, 32)).alias("id"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    roots = conversations.select("conv_id").unionByName(turns.select("conv_id")).filter("conv_id IS NOT NULL").distinct()
    none = F.lit(0).cast("long")
    return ids.unionByName(roots.select("conv_id", none.alias("position"), F.lit(b"").alias("id"), none.alias("words")))


def slot_values(value: str) -> list[Column]:
    """One aggregate for each position of a row, named after the value."""
    return [F.max(F.when(F.col("position") % WIDTH == i, F.col(value))).alias(f"{value}{i}") for i in SLOTS]


def code(lane: int, slot: int) -> Column:
    """Half of what a turn adds to a node's id; nothing where the row has no such turn."""
    turn = F.xxhash64(F.lit(lane), F.col("part") * WIDTH + slot, f"id{slot}")
    return F.when(F.col(f"id{slot}").isNull(), F.lit(0).cast("long")).otherwise(turn)


def codes(lane: int) -> Column:
    return reduce(Column.bitwiseXOR, (code(lane, slot) for slot in SLOTS))


def from_rows_before(rows: DataFrame, combine: str, columns: dict[str, str], backwards: bool = False) -> DataFrame:
    """``rows`` with an aggregate over the rows that come before in their conversation (or after).

    ``columns`` names the new columns and what they combine. Stretches of a
    long conversation are aggregated in parallel, then their totals.
    """
    def order(name: str) -> Column:
        return F.col(name).desc() if backwards else F.col(name)

    def earlier(value: str, window) -> Column:
        return F.coalesce(F.expr(f"{combine}({value})").over(
            window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long"))

    rows = rows.withColumn("stretch", F.expr(f"part div {STRETCH}"))
    totals = rows.groupBy("conv_id", "stretch").agg(*(F.expr(f"{combine}({v})").alias(n) for n, v in columns.items()))
    across = Window.partitionBy("conv_id").orderBy(order("stretch"))
    totals = totals.select("conv_id", "stretch", *(earlier(n, across).alias(f"total_{n}") for n in columns))
    within = Window.partitionBy("conv_id", "stretch").orderBy(order("part"))
    both = {"sum": Column.__add__, "bit_xor": Column.bitwiseXOR}[combine]
    return rows.withColumns({n: earlier(v, within) for n, v in columns.items()}).join(
        totals, ["conv_id", "stretch"]).withColumns(
        {n: both(F.col(n), F.col(f"total_{n}")) for n in columns}).drop("stretch", *(f"total_{n}" for n in columns))


def node_id(a: Column, b: Column) -> Column:
    return F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0"))


def roll_up(rows: DataFrame, aggregates: dict[str, str]) -> DataFrame:
    """All nodes: ``node, parent, depth`` and the aggregates over the conversations that pass them.

    In an aggregate, ``#`` stands for the number of a position in its row; the
    node gets the value at its own position.
    """
    each = [", ".join(f"{sql.replace('#', str(i))} AS {name}{i}" for i in SLOTS) if "#" in sql else f"{sql} AS {name}"
            for name, sql in aggregates.items()]
    nodes = rows.sparkSession.sql(ROLLUP.format(
        slots=", ".join(f"id{i}" for i in SLOTS), width=WIDTH, aggregates=", ".join(each),
        filled=" + ".join(f"int(id{i} IS NOT NULL)" for i in SLOTS)), rows=rows)

    def own(values: list[Column]) -> Column:
        return F.element_at(F.array(*values), F.col("level").cast("int"))

    a, b = (F.col(f"before_{name}").bitwiseXOR(codes(lane)) for lane, name in enumerate("ab"))
    last_a, last_b = (own([code(lane, slot) for slot in SLOTS]) for lane in (0, 1))
    return nodes.select(
        node_id(a, b).alias("node"), node_id(a.bitwiseXOR(last_a), b.bitwiseXOR(last_b)).alias("parent"),
        (F.col("part") * WIDTH + F.col("level") - 1).cast("long").alias("depth"),
        *(own([F.col(f"{name}{i}") for i in SLOTS]).alias(name) if "#" in sql else F.col(name)
          for name, sql in aggregates.items()))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    Reads ``conv_id, turn, role, text``; other columns are ignored. Turns follow
    each other by ``turn``, nulls first, and equal ones by role and text;
    repeated rows are turns of their own. A null role or text is empty. Rows
    without a conv_id are left out. ``conversations`` may list further ids,
    which count as conversations without turns. No conversation gives no node.

    A node stands for all conversations that begin with the same turns. The
    first table has ``node`` (its id), ``conv_id`` (the smallest of its
    conversations), ``depth`` (turns that lead to it, 0 for the root),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children below it, or itself) and ``saved_tokens``: the words that need not
    be read again if each turn from here on is read once for all its
    conversations. The second table has ``conv_id`` and ``node``.
    """
    spark = turns.sparkSession
    listed = turns if conversations is None else conversations
    ids = turn_ids(turns, listed).withColumn("part", F.expr(f"position div {WIDTH}"))
    rows = ids.groupBy("conv_id", "part").agg(*slot_values("id"), *slot_values("words"))
    rows = rows.withColumns({"code_a": codes(0), "code_b": codes(1)})
    rows = write_table(spark, from_rows_before(rows, "bit_xor", {"before_a": "code_a", "before_b": "code_b"}), "trie_rows")

    nodes = write_table(spark, roll_up(rows, {
        "conv_id": "min(conv_id)", "n_convs": "count(*)", "words": "max(words#)"}), "trie_nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])

    # Each node's share of the sums is carried by its smallest conversation, and from there added up for all nodes before.
    shares = nodes.select(
        "conv_id", F.col("depth").alias("position"), F.expr(f"depth div {WIDTH}").alias("part"),
        F.expr("(n_convs - 1) * words").alias("saved"), F.expr("bigint(n_children = 0)").alias("leaf"))
    shares = shares.filter("saved + leaf > 0").groupBy("conv_id", "part").agg(
        *slot_values("saved"), *slot_values("leaf"))
    values = [f"{name}{i}" for name in ("saved", "leaf") for i in SLOTS]
    carried = rows.join(shares, ["conv_id", "part"], "left").fillna(0, values).withColumns(
        {f"{name}_here": F.expr(" + ".join(f"{name}{i}" for i in SLOTS)) for name in ("saved", "leaf")})
    carried = from_rows_before(carried, "sum", {"saved_later": "saved_here", "leaf_later": "leaf_here"}, backwards=True)
    carried = carried.select("before_a", "before_b", "part", *(f"id{i}" for i in SLOTS), *(
        F.expr(" + ".join([f"{name}_later", *(f"{name}{j}" for j in range(i, WIDTH))])).alias(f"{name}{i}")
        for name in ("saved", "leaf") for i in SLOTS))
    sums = roll_up(carried, {"saved_tokens": "sum(saved#)", "n_leaves": "sum(leaf#)"}).drop("parent", "depth")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(sums, "node").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    ends = rows.groupBy("conv_id").agg(node_id(F.bit_xor("code_a"), F.bit_xor("code_b")).alias("node"))
    return trie, ends

"""The cheapest edits that give conversations a sound structure.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation. Edits keep a turn, give it another role, delete
it or insert an empty one. Blank and repeated turns are always deleted; the
cheapest edits of all others come from dynamic programming over four states.

Long conversations are cut into chunks that are worked on in parallel. Each
chunk starts from a guess of the costs that the chunk after it reports, and is
run again while the reported costs differ from its guess by more than a
constant. A few turns suffice to make costs independent of a guess, so one or two
passes are enough. Then all chunks trace their edits, in the same way: each
guesses the state in which the chunk before it ends.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from cinemetrics.llm.turn_order import counted, in_order
from cinemetrics.plans.common import write_table

CHUNK = 4096
BLANKS = " \t\n\x0b\x0c\r"

# The states: nothing yet, after a system turn, after a user's, after an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
ENDING = (0, 4, 2, 0)  # what it costs to finish a conversation from each state
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1


def kept_state(state: int, turn: str) -> int | None:
    """The state after a turn that stays as it is, if it may."""
    if state == NOTHING and turn.lower() == "s":
        return SYSTEM
    return FOLLOWING[state] if turn.lower() == ROLES[FOLLOWING[state]][0] else None


def costs_before(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost of finishing from each state before a turn, given those after it.

    A turn is the initial of its role, in upper case when its text is truncated.
    """
    extra = TRUNCATED if turn.isupper() else 0
    costs = []
    for state in range(4):
        stays = kept_state(state, turn)
        costs.append(min(DELETE + after[state], REROLE + extra + after[FOLLOWING[state]],
                         *(() if stays is None else (extra + after[stays],))))
    for state in (USER, ASSISTANT, USER, NOTHING, SYSTEM):
        costs[state] = min(costs[state], INSERT + costs[FOLLOWING[state]])
    return tuple(costs)


def all_costs(turns: str, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The costs before each turn and after the last one."""
    costs = [after]
    for turn in reversed(turns):
        costs.append(costs_before(turn, costs[-1]))
    return costs[::-1]


@lru_cache(maxsize=20_000)
def chunk_costs(turns: str, after: tuple[int, ...]) -> list[int]:
    """The costs before a chunk, less the smallest of them."""
    first = all_costs(turns, after)[0]
    return [cost - min(first) for cost in first]


@lru_cache(maxsize=20_000)
def trace(turns: str, after: tuple[int, ...], state: int) -> tuple[int, list[str]]:
    """The state after a chunk, and the cheapest edits of each turn with those inserted before it.

    Of equally cheap edits, the first of D, I, K and R is taken. An edit is one
    of these letters; after I and R comes the initial of the new role.
    """
    costs, edits = all_costs(turns, after), []
    for turn, here, later in zip(turns, costs, costs[1:]):
        extra, done = TRUNCATED if turn.isupper() else 0, ""
        while True:
            following, stays = FOLLOWING[state], kept_state(state, turn)
            if here[state] == DELETE + later[state]:
                done += "D"
                break
            if here[state] == INSERT + here[following]:
                done += "I" + ROLES[following][0]
                state = following
                continue
            if stays is not None and here[state] == extra + later[stays]:
                done, state = done + "K", stays
            else:
                done, state = done + "R" + ROLES[following][0], following
            break
        edits.append(done)
    return state, edits


@F.pandas_udf(ArrayType(IntegerType()))
def costs_of(turns: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([chunk_costs(t, tuple(a.tolist())) for t, a in zip(turns, after)])


@F.pandas_udf(ArrayType(IntegerType()))
def end_of(turns: pd.Series, after: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([[trace(t, tuple(a.tolist()), int(s[0]))[0]] for t, a, s in zip(turns, after, state)])


@F.pandas_udf(ArrayType(StringType()))
def edits_of(turns: pd.Series, after: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([trace(t, tuple(a.tolist()), int(s[0]))[1] for t, a, s in zip(turns, after, state)])


def settle(chunks: DataFrame, given: str, guess: list[int], run: Column, neighbour: Column, name: str) -> DataFrame:
    """``chunks`` with ``given``: what ``run`` returns for the neighbouring chunk, or ``guess`` where there is none.

    ``run`` reads ``given``. Chunks start from the guess and run again until
    each was given what its neighbour returned last.
    """
    spark = chunks.sparkSession
    guessed = F.array(*map(F.lit, guess))
    single = chunks.filter(f"n_rows <= {CHUNK}").withColumn(given, guessed)
    several = chunks.filter(f"n_rows > {CHUNK}").withColumn(given, guessed)
    while True:
        several = write_table(spark, several.withColumn("returned", run), name)
        several = several.withColumn("next", F.coalesce(neighbour, guessed))
        if several.filter(F.col("next") != F.col(given)).isEmpty():
            return single.unionByName(several.drop("returned", "next"))
        several = several.withColumn(given, F.col("next")).drop("returned", "next")


def find_faults(turns: DataFrame) -> DataFrame:
    """The turns in order, with ``fault`` and ``illegal``.

    Columns are those of :func:`in_order`. ``fault`` is the first that applies of
    blank (nothing but white space), duplicate (role and text stood earlier in
    the conversation) and truncated (no full stop, question or exclamation mark
    at the end), else null. ``illegal`` tells that the role can't follow the one before.
    """
    rows = write_table(turns.sparkSession, in_order(turns), "ordered_turns")
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("position").alias("position")).select(
        "conv_id", "position", F.lit(True).alias("new"))
    before = rows.select("conv_id", (F.col("position") + 1).alias("position"), F.left("role", F.lit(1)).alias("before"))
    text = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(text == "", "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))
    pair = F.concat("before", F.left("role", F.lit(1)))
    return rows.join(first, ["conv_id", "position"], "left").join(before, ["conv_id", "position"], "left").select(
        *rows.columns, fault.alias("fault"), F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))


def repair(faults: DataFrame) -> DataFrame:
    """The edits that mend the conversations of :func:`find_faults`, one row each, whatever becomes of the turn.

    Returns ``conv_id, position, step, edit, role, text, cost``. Edits follow each
    other by position and step. ``edit`` is K (keep), R (another role), D
    (delete) or I (insert an empty turn); ``role`` and ``text`` are those after it.
    Of the cheapest edits of a conversation, those are taken whose letters come
    first in the alphabet.
    """
    spark = faults.sparkSession
    doomed = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    turn = F.when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    live = faults.filter(~doomed).select("conv_id", "position", turn.alias("turn"),
                                         (F.col("n_rows") + 1).alias("end"))
    live = counted(live, "position", name="place").withColumn("chunk", F.expr(f"(place - 1) div {CHUNK}"))
    members = F.sort_array(F.collect_list(F.struct("position", "turn")))
    chunks = live.groupBy("conv_id", "chunk").agg(
        members.alias("members"), F.first("n_rows").alias("n_rows"), F.first("end").alias("end")).select(
        "conv_id", "chunk", "n_rows", "end", F.col("members.position").alias("positions"),
        F.array_join("members.turn", "").alias("turns"))
    chunks = write_table(spark, chunks, "repair_chunks")

    along = Window.partitionBy("conv_id").orderBy("chunk")
    chunks = settle(chunks, "after", list(ENDING), costs_of("turns", "after"), F.lead("returned").over(along), "repair_costs")
    chunks = settle(chunks, "state", [NOTHING], end_of("turns", "after", "state"), F.lag("returned").over(along),
                    "repair_states")

    # Turns that are missing at the end of a conversation come after its last turn.
    last = F.col("chunk") == F.expr(f"(n_rows - 1) div {CHUNK}")
    state = F.element_at(end_of("turns", "after", "state"), 1)
    missing = F.when(last & (state == USER), "Ia").when(last & (state == SYSTEM), "IuIa").otherwise("")
    edits = chunks.select("conv_id", F.explode(F.arrays_zip(
        F.concat("positions", F.array("end")).alias("position"),
        F.concat(edits_of("turns", "after", "state"), F.array(missing)).alias("edits"))).alias("one")).select(
        "conv_id", "one.position", F.posexplode(F.regexp_extract_all("one.edits", F.lit("([DK]|[IR][ua])"), 1)).alias("step", "edit"))

    done = faults.filter(doomed).select("conv_id", "position", F.lit(0).alias("step"), F.lit("D").alias("edit"))
    letter, role = F.left("edit", F.lit(1)), F.when(F.col("edit").endswith("u"), "user").when(F.col("edit").endswith("a"), "assistant")
    inserted = letter == "I"
    cost = F.when(letter == "D", DELETE).otherwise(
        F.when(inserted, INSERT).when(letter == "R", REROLE).otherwise(0)
        + F.when(~inserted & (F.col("fault") == "truncated"), TRUNCATED).otherwise(0))
    return edits.unionByName(done).join(faults.select("conv_id", "position", "role", "text", "fault"),
                                        ["conv_id", "position"], "left").select(
        "conv_id", "position", "step", letter.alias("edit"), F.coalesce(role, "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"), cost.cast("long").alias("cost"))

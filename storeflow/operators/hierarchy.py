"""Resolve each salesperson's chain of managers to the top.

Every member points at most at one manager, so the chains form a functional
graph. All chains are walked together, one step per iteration: each step is
a join of the current frontier with the (bounded, broadcast) edge table,
carrying the list of people already visited so a loop is detected the
moment a chain revisits someone. Every few steps the state is stored in
the shared checkpoint folder, which cuts the lineage and is where the walk
checks whether any chain is still moving; it ends after at most as many
steps as the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.operators.star import bounded_broadcast, one_per_key
from storeflow.session import checkpointed

# Walk steps between stored stages; a stage is also where the walk checks for the end.
STEPS_PER_STAGE = 8


def manager_edges(team: DataFrame) -> DataFrame:
    """``cur -> next`` for every member; ``next`` is NULL when the manager is unknown."""
    members = one_per_key(team.select("id", "manager_id"), "id")
    manager = F.col("manager_id")
    whole = manager.isNotNull() & (manager == F.floor(manager))
    edges = members.select(
        F.col("id").alias("cur"), F.when(whole, manager.cast("bigint")).alias("next")
    )
    known = members.select(F.col("id").alias("next"), F.lit(True).alias("_known"))
    return edges.join(bounded_broadcast(known), "next", "left").select(
        "cur", F.when(F.col("_known"), F.col("next")).alias("next")
    )


def resolve_chains(team: DataFrame, max_steps: int | None = None) -> DataFrame:
    """``id, top_id, depth, cycle`` for every member of the team.

    ``top_id`` is the last person reached before the chain ends or before it
    would revisit someone; ``depth`` counts the steps taken to reach it.
    """
    edges = manager_edges(team)
    if max_steps is None:
        max_steps = edges.count() + 1
    edges = bounded_broadcast(edges)
    state = edges.select(
        F.col("cur").alias("id"),
        "cur",
        F.lit(0).alias("depth"),
        F.array(F.col("cur")).alias("path"),
        F.lit(True).alias("active"),
        F.lit(False).alias("cycle"),
    )
    for step in range(max_steps):
        if step % STEPS_PER_STAGE == 0:
            state = checkpointed(state, "manager-chains")
            if state.filter(F.col("active")).isEmpty():
                break
        nxt = F.col("next")
        ends = nxt.isNull()
        loops = F.coalesce(F.array_contains(F.col("path"), nxt), F.lit(False))
        moves = F.col("active") & ~ends & ~loops
        state = state.join(edges, "cur", "left").select(
            "id",
            F.when(moves, nxt).otherwise(F.col("cur")).alias("cur"),
            F.when(moves, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(moves, F.array_append(F.col("path"), nxt)).otherwise(F.col("path")).alias("path"),
            moves.alias("active"),
            (F.col("cycle") | (F.col("active") & ~ends & loops)).alias("cycle"),
        )
    return state.select(
        "id", F.col("cur").alias("top_id"), F.col("depth").cast("int"), "cycle"
    )


def loops(edges: DataFrame) -> DataFrame:
    """``node`` and ``loop``, its smallest member, for every member of a loop of ``cur -> next`` edges.

    Steps are doubled: once everybody has gone more steps than there are
    people, whoever still stands somewhere stands in a loop. So long chains
    cost few joins.
    """
    steps, people = 1, edges.count()
    state = checkpointed(edges.select("cur", "next", F.least("cur", "next").alias("least")), "manager-steps")
    while steps <= people and not (state := state.where("next is not null")).isEmpty():
        ahead = state.select(F.col("cur").alias("next"), F.col("next").alias("_then"), F.col("least").alias("_least"))
        state = state.join(ahead, "next").select("cur", F.col("_then").alias("next"), F.least("least", "_least").alias("least"))
        state, steps = checkpointed(state, "manager-steps"), 2 * steps
    reached = state.where("next is not null").select(F.col("next").alias("cur")).distinct()
    return state.join(reached, "cur").select(F.col("cur").alias("node"), F.col("least").alias("loop"))


def team_sales(team: DataFrame, sales: DataFrame) -> DataFrame:
    """``id``, ``full_name``, ``team_size``, ``own_sales`` and ``team_sales`` for every member of the team.

    A team is everybody below a person, each once and never the person. Where
    managers form a loop, all its members are below each other, so a loop is
    first drawn together into one node. Sums then travel up the tree in steps
    of doubling length, each node's sum reaching every node above it once.
    """
    edges = checkpointed(manager_edges(team), "manager-edges")
    own = sales.groupBy(F.col("sales_person_id").alias("id")).agg(F.sum("total_cost").alias("own_sales"))
    people = team.select("id", F.concat_ws(" ", "first_name", "last_name").alias("full_name"))
    people = people.join(own, "id", "left").fillna(0, ["own_sales"])
    found = checkpointed(loops(edges), "manager-loops")
    below = edges.join(found, F.col("cur") == F.col("node"), "left").select("cur", "next", F.coalesce("loop", "cur").alias("group"), "loop")
    people = checkpointed(people.join(below.select(F.col("cur").alias("id"), "group"), "id"), "team-members")
    above = below.where("loop is null and next is not null").join(
        below.select(F.col("cur").alias("next"), F.col("group").alias("up")), "next"
    )
    ups = above.select("group", "up")
    sums = people.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.sum("own_sales").alias("total"))
    state = checkpointed(sums.join(ups, "group", "left"), "team-sums")
    while not state.where("up is not null").isEmpty():
        more = state.where("up is not null").groupBy(F.col("up").alias("group")).agg(F.sum("size").alias("_size"), F.sum("total").alias("_total"))
        ahead = state.select(F.col("group").alias("up"), F.col("up").alias("_then"))
        state = state.join(more, "group", "left").join(ahead, "up", "left").select(
            "group",
            (F.col("size") + F.coalesce("_size", F.lit(0))).alias("size"),
            (F.col("total") + F.coalesce("_total", F.lit(0))).alias("total"),
            F.col("_then").alias("up"),
        )
        state = checkpointed(state, "team-sums")
    return people.join(state, "group").select(
        "id", "full_name", (F.col("size") - 1).alias("team_size"), "own_sales", (F.col("total") - F.col("own_sales")).alias("team_sales")
    )

"""Graph jobs over transfers: chains, cycles and connected groups.

A transfer is a directed edge from the original reservation to the new one.
All three jobs iterate joins until a fixpoint. Each round's result is
checkpointed to the shared checkpoint folder, which cuts the lineage (plans
stay small) and lets a lost executor cost one round, not the whole job. The
driver only asks whether a round produced anything new; no data is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealflow.session import ensure_checkpoint_dir, staged


def _persist(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def transfer_edges(transfers: DataFrame, keep_self: bool = False) -> DataFrame:
    """Distinct directed edges (src, dst) with both ends known."""
    edges = transfers.where(
        F.col("srcreservationid").isNotNull() & F.col("dstreservationid").isNotNull()
    ).select(F.col("srcreservationid").alias("src"), F.col("dstreservationid").alias("dst"))
    if not keep_self:
        edges = edges.where(F.col("src") != F.col("dst"))
    return edges.distinct()


def transfer_chains(transfers: DataFrame) -> DataFrame:
    """From each moved reservation to the final reservations it ended up as.

    A final reservation has no outgoing edge. The search runs backwards from
    every final reservation at once, one edge per round, so each round only
    produces (start, end) pairs that belong to the answer; the first round
    reaching a pair gives its fewest hops. Starts whose every path stays in a
    cycle are never reached and have no row.
    """
    ensure_checkpoint_dir(transfers.sparkSession)
    edges = _persist(transfer_edges(transfers))
    sources = edges.select(F.col("src").alias("dst")).distinct()
    into_final = edges.join(sources, "dst", "left_anti")
    found = _persist(into_final.select(
        F.col("src").alias("start_id"), F.col("dst").alias("end_id"), F.lit(1).alias("hops")
    ))
    frontier = found
    while True:
        step = (
            edges.join(frontier, edges["dst"] == frontier["start_id"])
            .select(F.col("src").alias("start_id"), "end_id", (F.col("hops") + 1).alias("hops"))
            .distinct()
            .join(found, ["start_id", "end_id"], "left_anti")
        )
        step = _persist(step)
        if step.isEmpty():
            return found
        found = _persist(found.unionByName(step))
        frontier = step


def _trim_to_cycles(edges: DataFrame) -> DataFrame:
    """Drop edges out of nodes without incoming edges and into nodes without
    outgoing ones, until none is left to drop; every cycle survives."""
    while True:
        has_in = edges.select(F.col("dst").alias("src")).distinct()
        has_out = edges.select(F.col("src").alias("dst")).distinct()
        kept = _persist(edges.join(has_in, "src", "left_semi").join(has_out, "dst", "left_semi"))
        if kept.count() == edges.count():
            return kept
        edges = kept


def transfer_cycles(transfers: DataFrame) -> DataFrame:
    """Reservations that transfers move back to themselves, with the fewest
    edges of such a cycle (1 for a self pair).

    Nodes that cannot lie on a cycle are trimmed first; a breadth-first search
    then runs from every remaining node at once and stops for a node as soon
    as it returns to it.
    """
    ensure_checkpoint_dir(transfers.sparkSession)
    edges = _persist(transfer_edges(transfers, keep_self=True))
    core = _trim_to_cycles(edges.where(F.col("src") != F.col("dst")))
    self_loops = edges.where(F.col("src") == F.col("dst")).select(
        F.col("src").alias("reservation_id"), F.lit(1).alias("cycle_length")
    )
    visited = _persist(core.select(F.col("src").alias("start"), F.col("dst").alias("node"), F.lit(1).alias("hops")))
    frontier = visited
    closed = []
    while True:
        returned = frontier.where(F.col("node") == F.col("start"))
        closed.append(_persist(returned.select(F.col("start").alias("reservation_id"), F.col("hops").alias("cycle_length"))))
        done = closed[-1].select(F.col("reservation_id").alias("start"))
        for earlier in closed[:-1]:
            done = done.unionByName(earlier.select(F.col("reservation_id").alias("start")))
        open_frontier = frontier.where(F.col("node") != F.col("start")).join(done, "start", "left_anti")
        step = (
            open_frontier.join(core, open_frontier["node"] == core["src"])
            .select("start", F.col("dst").alias("node"), (F.col("hops") + 1).alias("hops"))
            .distinct()
            .join(visited, ["start", "node"], "left_anti")
        )
        step = _persist(step)
        if step.isEmpty():
            break
        visited = _persist(visited.unionByName(step))
        frontier = step
    cycles = self_loops
    for part in closed:
        cycles = cycles.unionByName(part)
    return cycles.groupBy("reservation_id").agg(F.min("cycle_length").cast("int").alias("cycle_length"))


def _canonical(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")).where(
        F.col("lo") != F.col("hi")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )
    smallest = staged(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "smallest_neighbours")
    linked = both.join(smallest, "u").where(F.col("v") > F.col("u")).select("v", "m")
    return _canonical(linked, "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = staged(edges.groupBy("hi").agg(F.min("lo").alias("m")), "smallest_neighbours")
    linked = edges.join(smallest, "hi").select(F.col("lo").alias("x"), "m").unionByName(
        smallest.select(F.col("hi").alias("x"), "m")
    )
    return _canonical(linked, "x", "m")


def _unsettled(edges: DataFrame) -> DataFrame:
    """Nodes that still join stars: leaves with several centres, and leaves that are centres too.

    Edges are stored as (lo, hi) with lo < hi, so without such nodes each edge
    joins a leaf to the smallest id of its group.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("lo").alias("node"), F.lit(0).alias("leaf")), F.struct(F.col("hi").alias("node"), F.lit(1).alias("leaf")),
    )).alias("end"))
    roles = ends.groupBy("end.node").agg(F.sum("end.leaf").alias("centres"), F.min("end.leaf").alias("only_leaf"))
    return roles.where("centres > 1 OR centres = 1 AND only_leaf = 0").select("node")


def _stars(edges: DataFrame) -> DataFrame:
    """``edges`` rewired so that each connected group is a star around its smallest id.

    A group that has become a star leaves the rounds at once; most do after the first.
    """
    finished = []
    while True:
        edges = staged(_small_star(staged(_large_star(edges), "transfer_links")), "transfer_links")
        unsettled = staged(_unsettled(edges), "unsettled_nodes")
        if unsettled.isEmpty():
            return reduce(DataFrame.unionByName, finished, edges)
        # A centre's group is a finished star unless the centre or one of its leaves is unsettled.
        centres = edges.join(unsettled.withColumnRenamed("node", "hi"), "hi", "left_semi").select("lo").union(unsettled)
        going_on = staged(centres.distinct().withColumn("open", F.lit(True)), "unfinished_groups")
        parted = staged(edges.join(going_on, "lo", "left"), "transfer_links")
        finished.append(parted.where("open IS NULL").select("lo", "hi"))
        edges = parted.where("open").select("lo", "hi")


def transfer_groups(transfers: DataFrame) -> DataFrame:
    """Reservations connected by transfers in either direction, as groups.

    Connected components by alternating large-star and small-star rounds
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014),
    which converge in a logarithmic number of rounds and leave each group as a
    star around its smallest id. ``group_id`` is that id. Both sides of every join
    are written first, so that a reservation with very many transfers is split.
    """
    edges = staged(_canonical(transfers.where(
        F.col("srcreservationid").isNotNull() & F.col("dstreservationid").isNotNull()
    ), "srcreservationid", "dstreservationid"), "transfer_links")
    edges = _stars(edges)
    centres = staged(edges.groupBy("lo").agg((F.count(F.lit(1)) + 1).alias("group_size")), "group_sizes")
    grouped = edges.join(centres, "lo").select(F.col("hi").alias("reservation_id"), F.col("lo").alias("group_id"), "group_size").unionByName(
        centres.select(F.col("lo").alias("reservation_id"), F.col("lo").alias("group_id"), "group_size"))
    # Reservations named only by transfers that link nothing are groups of one.
    ends = F.coalesce("srcreservationid", "dstreservationid")
    unlinked = F.coalesce(F.col("srcreservationid") == F.col("dstreservationid"), F.lit(True))
    alone = transfers.where(unlinked & ends.isNotNull()).select(ends.alias("reservation_id")).distinct()
    linked = edges.select(F.col("hi").alias("reservation_id")).unionByName(centres.select(F.col("lo").alias("reservation_id")))
    return grouped.unionByName(alone.join(linked, "reservation_id", "left_anti").select(
        "reservation_id", F.col("reservation_id").alias("group_id"), F.lit(1).cast("bigint").alias("group_size")))


def transfer_final_owners(transfers: DataFrame, reservations: DataFrame) -> DataFrame:
    """For each moved reservation and each final reservation it ended up as:
    the student owning each end, to see who a moved meal ended up with.

    One row per (chain, owner of the start, owner of the end) combination;
    reservation ids held by several rows multiply rows, and an end or start
    with no known owner keeps a NULL owner.
    """
    owners = reservations.where(F.col("id").isNotNull()).select("id", "studentid")
    chains = transfer_chains(transfers)
    return (
        chains.join(owners.select(F.col("id").alias("start_id"), F.col("studentid").alias("from_studentid")),
                    "start_id", "left")
        .join(owners.select(F.col("id").alias("end_id"), F.col("studentid").alias("to_studentid")), "end_id", "left")
        .select("start_id", "end_id", "hops", "from_studentid", "to_studentid")
    )

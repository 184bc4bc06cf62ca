"""Near-duplicate embeddings through spherical k-means cells.

Vectors link when their cosine reaches a threshold. Each vector is at home in the cell of
its nearest centroid and a guest in the later cells that may hold a vector linked to it:
the plane halfway between two centroids separates their cells, and a vector further from
it than the sine of the widest linked angle links with nothing beyond. So every linked
pair meets in exactly one cell, and the link counts for both. Cells are compared by blocked
matrix products in double precision, so the links are those that comparing all pairs finds.

Vectors spread evenly over many dimensions lie near most borders. Their cells rule out few
pairs, and the work grows with the square of their number; clustered vectors need less.

Equal vectors are compared once and counted by their number. Larger cells are cut into
parts that are compared pairwise in separate tasks. Links are not written out one by one:
a task returns counts, and per vector the smallest one connected to it there.

Null vectors, zero vectors and those with null or non-finite components link with nothing.
Vectors of another length than most are an error. Rows with the same id are an error of
the input; each gives a row, and they share one place in the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealflow.llm.components import components
from mealflow.llm.tables import written

THRESHOLD = 0.9
#: Vectors that the centroids are fitted on, at most; all vectors are assigned.
SAMPLE = 20_000
#: Wanted vectors in a cell, largest number of cells, and vectors in one part of a cell.
CELL, MAX_CELLS, PART = 4_000, 4_096, 8_000
BLOCK = 1_024


def fit_centroids(vectors: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids that raise the cosine of each vector with the nearest of them."""
    rng = np.random.default_rng(7)
    centroids = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        home = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, vectors)
        size = np.linalg.norm(sums, axis=1)
        centroids = np.where(size[:, None] > 1e-9, sums / np.maximum(size, 1e-9)[:, None], centroids)
    return np.unique(centroids, axis=0)


def _unit(column: pd.Series) -> np.ndarray:
    found = np.array(column.tolist(), np.float64)
    return found / np.linalg.norm(found, axis=1)[:, None]


def _assign(centroids: np.ndarray, threshold: float):
    between = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)
    reach = np.sqrt(1 - threshold**2) + 1e-9  # the rest covers rounding

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 2_000):
                batch = whole.iloc[at : at + 2_000]
                near = _unit(batch["vector"]) @ centroids.T
                home = near.argmax(axis=1)
                gap = near[np.arange(len(near)), home][:, None] - near
                later = np.arange(len(centroids)) >= home[:, None]
                row, cell = np.nonzero(later & (gap <= reach * between[home]))
                found = batch.iloc[row].copy()
                found["cell"], found["home"] = cell.astype(np.int32), cell == home[row]
                yield found

    return run


def _hook(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of linked vectors, always below the smaller root."""
    while len(a):
        while (above := parent[parent]).tolist() != parent.tolist():
            parent[:] = above
        x, y = parent[a], parent[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))


def _compare(threshold: float):
    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["rep", "left"], ascending=[True, False], kind="stable")
        left, right = part[part["left"]], part[~part["left"]]
        ids = np.unique(part["rep"].to_numpy())
        parent = np.arange(len(ids))
        own, other = _unit(left["vector"]) if len(left) else np.zeros((0, 1)), _unit(right["vector"]) if len(right) else np.zeros((0, 1))
        at, to = np.searchsorted(ids, left["rep"]), np.searchsorted(ids, right["rep"])
        weight, links = right["copies"].to_numpy(np.int64), np.zeros(len(left), np.int64)
        own_weight, guest, guest_links = left["copies"].to_numpy(np.int64), ~right["home"].to_numpy(bool), np.zeros(len(right), np.int64)
        for i in range(0, len(own), BLOCK):
            for j in range(0, len(other), BLOCK):
                a, b = np.nonzero(own[i : i + BLOCK] @ other[j : j + BLOCK].T >= threshold)
                apart = at[a + i] != to[b + j]
                a, b = a[apart] + i, b[apart] + j
                np.add.at(links, a, weight[b])
                # Two vectors at home here meet twice, a guest only as the right one.
                np.add.at(guest_links, b[guest[b]], own_weight[a[guest[b]]])
                _hook(parent, at[a], to[b])
        while (above := parent[parent]).tolist() != parent.tolist():
            parent = above
        joined = parent != np.arange(len(ids))
        return pd.concat([
            pd.DataFrame({"rep": left["rep"].to_numpy(), "links": links, "joined": pd.array([None] * len(left), "Int64")}),
            pd.DataFrame({"rep": right["rep"].to_numpy()[guest_links > 0], "links": guest_links[guest_links > 0], "joined": pd.array([None] * int((guest_links > 0).sum()), "Int64")}),
            pd.DataFrame({"rep": ids[joined], "links": 0, "joined": pd.array(ids[parent[joined]], "Int64")}),
        ])

    return run


def linked_embeddings(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept (the smallest id of its group)."""
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    key = F.sha2(F.concat_ws(",", F.col("vector").cast("array<string>")), 256)
    rows = written(rows.withColumn("same", F.when(sound, key)), "vectors")
    reps = written(
        rows.where("same IS NOT NULL").groupBy("same").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "distinct-vectors",
    )
    total = reps.count()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = reps.select("vector").sample(min(1.0, SAMPLE / total), seed=7).limit(SAMPLE).toPandas() if total > SAMPLE else reps.select("vector").toPandas()
    centroids = fit_centroids(_unit(sample["vector"]), min(MAX_CELLS, -(-total // CELL)))
    members = written(
        reps.select("rep", "copies", "vector").mapInPandas(
            _assign(centroids, threshold), "rep BIGINT, copies BIGINT, vector ARRAY<DOUBLE>, cell INT, home BOOLEAN"), "cells")
    parts = members.groupBy("cell").agg(
        F.ceil(F.count_if("home") / PART).cast("int").alias("homes"), F.ceil(F.count("*") / PART).cast("int").alias("parts")).where("homes > 0")
    dealt = members.join(F.broadcast(parts), "cell")

    def own(count: str):
        return F.pmod(F.xxhash64("rep"), count).cast("int")

    def each(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = dealt.where("home").select("*", F.lit(True).alias("left"), own("homes").alias("i"), each("parts").alias("j"))
    right = dealt.select("*", F.lit(False).alias("left"), each("homes").alias("i"), own("parts").alias("j"))
    found = written(
        left.unionByName(right).select("cell", "i", "j", "rep", "copies", "vector", "home", "left").groupBy("cell", "i", "j")
        .applyInPandas(_compare(threshold), "rep BIGINT, links BIGINT, joined BIGINT"), "found-links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(found.where("joined IS NOT NULL").select("rep", "joined"))
    by_rep = reps.select("same", "rep", "copies").join(links, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
    known = written(by_rep.select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")), "vector-groups")
    return rows.join(known, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"))

"""Graph jobs equal plain breadth-first searches and union-find over the same edges."""

from collections import defaultdict, deque

import pytest

from mealflow import jobs
from mealflow.operators import graph, graph_sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

PAIRS = "SELECT srcreservationid, dstreservationid FROM transfers"


def _pairs(data_dir):
    return duckdb_rows(data_dir, PAIRS)


def _bfs(adj, start):
    dist = {}
    queue = deque()
    for n in adj.get(start, ()):
        if n not in dist:
            dist[n] = 1
            queue.append(n)
    while queue:
        u = queue.popleft()
        for n in adj.get(u, ()):
            if n not in dist:
                dist[n] = dist[u] + 1
                queue.append(n)
    return dist


def expected_chains(pairs):
    adj = defaultdict(set)
    for s, d in pairs:
        if s is not None and d is not None and s != d:
            adj[s].add(d)
    out = {}
    for start in adj:
        for node, hops in _bfs(adj, start).items():
            if node not in adj:
                out[(start, node)] = hops
    return out


def expected_cycles(pairs):
    adj = defaultdict(set)
    for s, d in pairs:
        if s is not None and d is not None:
            adj[s].add(d)
    out = {}
    for start in adj:
        hops = _bfs(adj, start).get(start)
        if hops is not None:
            out[start] = hops
    return out


def expected_groups(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in pairs:
        for n in (s, d):
            if n is not None:
                parent.setdefault(n, n)
        if s is not None and d is not None:
            a, b = find(s), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_transfer_chains(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    got = {(r["start_id"], r["end_id"]): r["hops"] for r in jobs.transfer_chains(spark, data_dir).collect()}
    assert got == expected_chains(_pairs(data_dir))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_transfer_cycles(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    got = {r["reservation_id"]: r["cycle_length"] for r in jobs.transfer_cycles(spark, data_dir).collect()}
    assert got == expected_cycles(_pairs(data_dir))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_transfer_groups(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    got = {r["reservation_id"]: (r["group_id"], r["group_size"]) for r in jobs.transfer_groups(spark, data_dir).collect()}
    assert got == expected_groups(_pairs(data_dir))


def test_graph_jobs_on_made_up_chains_and_cycles(spark, tmp_path):
    # Made-up transfers: a chain 1->2->3, a branch 2->4, a cycle 5->6->7->5 with an
    # exit 7->8, a closed cycle 9<->10, a self pair 11->11, repeats and NULLs.
    rows = [(1, 2), (2, 3), (2, 4), (1, 2), (5, 6), (6, 7), (7, 5), (7, 8), (9, 10), (10, 9),
            (11, 11), (None, 12), (13, None), (3, 3)]
    df = spark.createDataFrame(rows, "srcreservationid bigint, dstreservationid bigint").selectExpr(
        "*", "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at")
    chains = {(r[0], r[1]): r[2] for r in graph.transfer_chains(df).collect()}
    assert chains == expected_chains(rows)
    assert chains[(1, 3)] == 2 and chains[(5, 8)] == 3 and (9, 10) not in chains
    cycles = {r[0]: r[1] for r in graph.transfer_cycles(df).collect()}
    assert cycles == {5: 3, 6: 3, 7: 3, 9: 2, 10: 2, 11: 1, 3: 1}
    groups = {r[0]: (r[1], r[2]) for r in graph.transfer_groups(df).collect()}
    assert groups == expected_groups(rows)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_transfer_final_owners(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    owners = {}
    for rid, sid in duckdb_rows(data_dir, "SELECT id, studentid FROM reservations WHERE id IS NOT NULL"):
        owners.setdefault(rid, []).append(sid)
    expected = []
    for (start, end), hops in expected_chains(_pairs(data_dir)).items():
        for a in owners.get(start, [None]):
            for b in owners.get(end, [None]):
                expected.append((start, end, hops, a, b))
    got = [tuple(r) for r in jobs.transfer_final_owners(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


SQL_CASES = [
    (jobs.transfer_chains, graph_sql.CHAINS_TO_FINAL_RESERVATIONS),
    (jobs.transfer_cycles, graph_sql.SHORTEST_CYCLES),
    (jobs.transfer_groups, graph_sql.CONNECTED_GROUPS),
    (jobs.transfer_final_owners, graph_sql.CHAIN_END_OWNERS),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_graph_job_matches_recursive_sql(spark, odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duckdb_rows(odd, sql))


def test_groups_around_a_hub_and_along_a_chain(spark):
    # Made-up transfers: one reservation linked with 3,000 others, a chain of 60 in mixed order, and a bridge between them.
    hub = [(5_000, i) if i % 2 else (i, 5_000) for i in range(1, 3_001)]
    chain = [(10_000 + (i * 37) % 61, 10_000 + ((i + 1) * 37) % 61) for i in range(60)]
    for pairs in (hub + chain, hub + chain + [(2_999, 10_030)]):
        transfers = spark.createDataFrame(pairs, "srcreservationid BIGINT, dstreservationid BIGINT")
        groups = {r[0]: (r[1], r[2]) for r in graph.transfer_groups(transfers).collect()}
        assert groups == expected_groups(pairs)


def test_groups_that_are_done_take_no_part_in_later_rounds(spark, monkeypatch):
    rounds = []

    def counted(df, job, plain=graph.staged):
        done = plain(df, job)
        if job == "smallest_neighbours":
            rounds.append(done.count())
        return done

    monkeypatch.setattr(graph, "staged", counted)
    pairs = [(1000 + 2 * n, 1001 + 2 * n) for n in range(100)] + [(n, n + 1) for n in range(1, 20)]
    transfers = spark.createDataFrame(pairs, "srcreservationid bigint, dstreservationid bigint")
    groups = {r["reservation_id"]: (r["group_id"], r["group_size"]) for r in graph.transfer_groups(transfers).collect()}
    assert groups == {n: (1, 20) for n in range(1, 21)} | {n: (n - n % 2, 2) for n in range(1000, 1200)}
    assert rounds[0] > 200 and max(rounds[2:]) <= 20

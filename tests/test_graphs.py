"""Graph loops on small made-up graphs, checked against brute force."""

from __future__ import annotations

from collections import deque

from hypothesis import given, settings
from hypothesis import strategies as st

from parity.operators.graph import connected_components, transitive_closure


def brute_closure(edges):
    nodes = {a for a, _ in edges} | {b for _, b in edges}
    out = {}
    for s in nodes:
        seen, q = {}, deque([(s, 0)])
        while q:
            n, d = q.popleft()
            for a, b in edges:
                if a == n and (b not in seen):
                    seen[b] = d + 1
                    q.append((b, d + 1))
        for t, d in seen.items():
            out[(s, t)] = d
    return out


edge_lists = st.lists(st.tuples(st.sampled_from("abcdef"), st.sampled_from("abcdef")), max_size=10)


@settings(max_examples=10, deadline=None)
@given(edges=edge_lists)
def test_closure_matches_breadth_first_search(spark, edges):
    df = spark.createDataFrame(edges or [("x", "y")], "p string, c string")
    edges = edges or [("x", "y")]
    got = {(r["ancestor"], r["descendant"]): r["depth"] for r in transitive_closure(df, "p", "c").collect()}
    assert got == brute_closure(set(edges))


def test_closure_with_cycle_and_repeats(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "b")], "p string, c string")
    got = {(r["ancestor"], r["descendant"]): r["depth"] for r in transitive_closure(df, "p", "c").collect()}
    assert got[("a", "a")] == 3 and got[("a", "c")] == 2 and len(got) == 9


def brute_components(pairs):
    groups = {}
    for n, g in pairs:
        groups.setdefault(g, set()).add(n)
    parent = {n: n for n, _ in pairs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for members in groups.values():
        ms = sorted(members)
        for m in ms[1:]:
            ra, rb = find(ms[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), set()).add(n)
    return {n: min(c) for c in comps.values() for n in c}


memberships = st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3", "p4", "p5", "p6"]),
                                 st.sampled_from(["e:x", "e:y", "x:1", "x:2"])), min_size=1, max_size=12)


@settings(max_examples=10, deadline=None)
@given(pairs=memberships)
def test_components_match_union_find(spark, pairs):
    df = spark.createDataFrame(pairs, "n string, g string")
    got = {r["n"]: r["component"] for r in connected_components(df, "n", "g").collect()}
    assert got == brute_components(pairs)


def test_chain_of_shared_ids_forms_one_cluster(spark):
    # Made-up persons linked in a chain: p1-p2 by email, p2-p3 by id, p3-p4 by email.
    pairs = [("p4", "e:z"), ("p3", "e:z"), ("p3", "x:7"), ("p2", "x:7"), ("p2", "e:a"), ("p1", "e:a")]
    df = spark.createDataFrame(pairs, "n string, g string")
    got = {r["n"]: r["component"] for r in connected_components(df, "n", "g").collect()}
    assert set(got.values()) == {"p1"} and len(got) == 4


def test_identity_clusters_job_matches_union_find(spark):
    """The job on the odd tables against a union-find over the same links."""
    from tests.conftest import data_root
    from parity.plans import jobs
    from parity.sources.tables import Tables
    folder = f"{data_root()}/odd"
    t = Tables(spark, folder)
    persons = {r["person_id"]: r["email"] for r in t.person.select("person_id", "email").collect()}
    pairs = []
    for pid, email in persons.items():
        if email is not None:
            pairs.append((pid, "e:" + email.strip(" \t\n\r\f\v 　").lower()))
    for r in t.person_site_map.select("person_id", "external_id").collect():
        if r["external_id"] is not None and r["person_id"] in persons:
            pairs.append((r["person_id"], "x:" + r["external_id"]))
    label = brute_components(pairs)
    sizes = {}
    for n, c in label.items():
        sizes[c] = sizes.get(c, 0) + 1
    want = {n: (c, sizes[c]) for n, c in label.items() if sizes[c] >= 2}
    got = {r["person_id"]: (r["cluster_id"], r["size"]) for r in jobs.person_identity_clusters(spark, folder).collect()}
    assert got == want

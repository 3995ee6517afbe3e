"""Mention ranks against a direct solution of the same equations."""

import numpy as np
import pytest

from pulsepost.operators.mentions import mention_links, mention_rank
from pulsepost.plans import posts


def solved(names, links, follow=0.85):
    """Scores from the full matrix, with jumps from accounts that mention nobody."""
    at = {name: k for k, name in enumerate(names)}
    n = len(names)
    move = np.zeros((n, n))
    for source, target in links:
        if source != target:
            move[at[target], at[source]] = 1
    out = move.sum(axis=0)
    move = np.where(out > 0, move / np.maximum(out, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - follow * move, np.full(n, (1 - follow) / n))
    return dict(zip(names, scores))


def ranked(spark, names, links):
    accounts = spark.createDataFrame([(n,) for n in names], "username string")
    rows = mention_rank(accounts, spark.createDataFrame(links, "source string, target string")).collect()
    assert len(rows) == len(names)
    return {r.username: r for r in rows}


def test_a_made_up_graph(spark):
    rng = np.random.default_rng(5)
    names = [f"u{k}" for k in range(60)]
    # A ring that attention circles in for long, random links, one loop, and accounts without any link.
    links = {(names[k], names[(k + 1) % 9]) for k in range(9)} | {(names[a], names[b]) for a, b in rng.integers(0, 40, (120, 2))} | {("u3", "u3")}
    found, want = ranked(spark, names, sorted(links)), solved(names, links)
    assert abs(sum(r.score for r in found.values()) - 1) < 1e-12
    assert max(abs(found[n].score - want[n]) for n in names) < 1e-10
    for name in names:
        assert found[name].n_mentioners == len({a for a, b in links if b == name and a != b})


def test_without_links(spark):
    found = ranked(spark, ["a", "b"], [])
    assert [(r.n_mentioners, r.score) for r in found.values()] == [(0, 0.5), (0, 0.5)]


def test_mentions_are_taken_as_they_stand(spark):
    text = 'Hi @<span>Bob</span>, @<span></span> @<span>a\nb</span> @carl <span>dan</span> @<span>Bob</span> @<span>open'
    rows = spark.createDataFrame([("ann", text), ("ann", text), (None, text), ("eve", None)], "username string, content string")
    assert {tuple(r) for r in mention_links(rows).collect()} == {("ann", "Bob"), ("ann", "a\nb")}


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_ranks_of_real_posts(spark, request, name):
    folder = request.getfixturevalue(name)
    found = {r.username: r.score for r in posts.mention_rank(spark, folder).collect()}
    decoded = posts.decoded_posts(spark, folder).where("username IS NOT NULL")
    links = {tuple(r) for r in mention_links(decoded).collect()}
    names = sorted({r.username for r in decoded.collect()} | {b for _, b in links})
    want = solved(names, links)
    assert found.keys() == want.keys() and len(links) > 50
    assert max(abs(found[n] - want[n]) for n in names) < 1e-9


def test_no_broadcast_passes_accounts_through_the_driver(spark, capsys):
    accounts = spark.createDataFrame([("a",), ("b",), ("c",)], "username string")
    mention_rank(accounts, spark.createDataFrame([("a", "b"), ("b", "a")], "source string, target string")).explain()
    assert "Broadcast" not in capsys.readouterr().out

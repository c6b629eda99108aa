"""Identities over shared and changed addresses. All people are made up for the test."""

import random
from collections import defaultdict

from tidemark.operators.identities import customer_emails, customer_identities
from tests.conftest import envelope


def found(spark, links, emails=()):
    links = spark.createDataFrame(links, "customer_id string, email string")
    emails = spark.createDataFrame([(e,) for e in emails], "email string")
    return {(r.member_kind, r.member): r.identity_id for r in customer_identities(links, emails, links.select("customer_id")).collect()}


def test_known_identities(spark):
    got = found(spark, [("10", "a"), ("9", "a"), ("9", "b:c"), ("x", "d")], ["b:c", "e"])
    assert got == {("customer", "9"): "9", ("customer", "10"): "9", ("email", "a"): "9", ("email", "b:c"): "9",
                   ("customer", "x"): "x", ("email", "d"): "x", ("email", "e"): "e"}
    assert found(spark, []) == {}


def test_chains_and_hot_addresses_equal_a_plain_search(spark):
    rng = random.Random(4)
    links = [(str(c), f"chain{c + k}") for c in range(60) for k in (0, 1)]
    links += [(str(c), "guest") for c in range(1000, 1300)]
    links += [(str(rng.randint(2000, 2200)), f"e{rng.randint(0, 150)}") for _ in range(200)]
    near = defaultdict(set)
    for c, e in links:
        near["customer", c].add(("email", e))
        near["email", e].add(("customer", c))
    expected = {}
    for node in near:
        if node not in expected:
            reached = [node]
            for n in reached:
                reached += near[n] - set(reached)
            name = str(min(int(m) for kind, m in reached if kind == "customer"))
            expected |= dict.fromkeys(reached, name)
    assert found(spark, links) == expected


def test_every_version_counts_and_case_does_not(spark):
    raw = envelope(spark, [({"customer_id": 1, "email": e}, 0, k, "2024-01-01 00:00:00") for k, e in enumerate(["A@x", "a@X", " b ", "", "  ", None])]
                   + [({"email": "c"}, 0, 9, "2024-01-01 00:00:00")])
    assert sorted(map(tuple, customer_emails(raw).collect())) == [("1", " b "), ("1", "a@x")]

"""Campaign credit by removal, worked out by hand and against chains solved one removal at a time."""

import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators.removal import campaign_removal_attribution, path_events, removal_effects

ORDERS = "customer_email string, order_date date, total_amount decimal(12,2)"
RESPONSES = "response_id string, customer_id string, campaign_id string, responded_at string"


def credited(spark, orders, people, responses):
    completed = spark.createDataFrame([(e, d and date.fromisoformat(d), a and Decimal(a)) for e, d, a in orders], ORDERS)
    events = path_events(completed, spark.createDataFrame(people, "customer_id string, email string"),
                         spark.createDataFrame(responses, RESPONSES)
                         .withColumn("responded_at", F.col("responded_at").cast("timestamp_ntz")))
    return {r.campaign_id: (r.removal_effect, r.revenue) for r in campaign_removal_attribution(events, completed).collect()}


def test_paths_and_revenue_by_hand(spark):
    # Customer 1: a, b, order; then a, nothing. Customer 2 shares the email: b, order. Customer 9 is unknown: a, nothing.
    people = [("1", "A@x.test"), ("2", "a@X.test"), ("3", None)]
    responses = [("10", "1", "b", "2024-01-05 09:00:00"), ("9", "1", "a", "2024-01-05 09:00:00"),
                 ("11", "1", "a", "2024-01-07 00:00:00"), ("12", "2", "b", "2024-01-02 00:00:00"),
                 ("13", "9", "a", "2024-01-02 00:00:00"), ("14", None, "c", "2024-01-02 00:00:00"),
                 ("15", "1", "c", None)]
    orders = [("a@x.test", "2024-01-05", "60"), ("A@x.test", "2024-01-05", "40"), ("a@x.test", "2024-01-06", "7"),
              (None, "2024-01-05", "1"), ("a@x.test", None, None)]
    found = credited(spark, orders, people, responses)
    # From the start 3/4 go to a and 1/4 to b; a leads to b in 1 of 3 cases, b always to an order.
    # Chance of an order: 1/4 + 3/4 * 1/3 = 1/2. Without a 1/4 is left, without b nothing.
    assert found == {"a": (pytest.approx(0.5), pytest.approx(100 / 3)), "b": (pytest.approx(1.0), pytest.approx(200 / 3)),
                     None: (None, 8.0)}


def test_nothing_to_credit(spark):
    assert credited(spark, [], [], []) == {}
    assert credited(spark, [], [("1", "a")], [("1", "1", "a", "2024-01-01 00:00:00")]) == {"a": (0.0, 0.0)}
    assert credited(spark, [("a", "2024-01-01", None)], [("1", "a")], []) == {None: (None, 0.0)}


def test_effects_equal_chains_with_one_campaign_removed():
    rng = random.Random(3)
    for _ in range(30):
        names = [f"c{k}" for k in range(rng.randint(1, 6))]
        steps = [(s, t, False, rng.randint(1, 9)) for s in [None, *names] for t in names if rng.random() < 0.6 or s is None]
        steps += [(s, None, converts, rng.randint(1, 9)) for s in names for converts in (True, False)]

        def chance(removed=None):
            """The chance of an order from the start, by following the chain for many steps."""
            totals = {s: sum(n for a, _, _, n in steps if a == s) for s in [None, *names]}
            place, won = {None: 1.0}, 0.0
            for _ in range(3000):
                after = dict.fromkeys(names, 0.0)
                for s, t, converts, n in steps:
                    share = place.get(s, 0.0) * n / totals[s]
                    if t is None:
                        won += share * converts
                    elif t != removed:
                        after[t] += share
                place = after
                if sum(place.values()) < 1e-13:
                    break
            return won
        effects = removal_effects(steps)
        assert [effects[c] for c in names] == pytest.approx([1 - chance(c) / chance() for c in names], abs=1e-9)
    assert np.isfinite(list(effects.values())).all()

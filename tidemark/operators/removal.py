"""Campaign credit by removal: how many conversions would be lost without each campaign.

The responses of a customer form paths that end in an order day or in nothing.
Counting the steps between campaigns over all paths gives a Markov chain. Taking
a campaign out of it lowers the chance of a conversion, and revenue is shared
out in proportion to these losses.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.customers import simple_lower


def path_events(completed: DataFrame, customers: DataFrame, responses: DataFrame) -> DataFrame:
    """Responses and order days of each customer, each with what came before and comes after it.

    ``campaign_id`` is null for an order day, which follows the responses of that
    date. ``before`` is the campaign of the event before, ``after_order`` tells
    whether an order day comes next, and is null after the last event. An order
    day occurs once for every customer with its email.
    """
    days = completed.where("customer_email is not null and order_date is not null") \
        .groupBy(simple_lower(F.col("customer_email")).alias("email"), F.col("order_date").alias("day")) \
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("amount"))
    people = customers.where("customer_id is not null and email is not null").select(
        "customer_id", simple_lower(F.col("email")).alias("email"))
    events = responses.where("customer_id is not null and responded_at is not null").select(
        "customer_id", F.to_date("responded_at").alias("day"), "campaign_id", "responded_at", "response_id",
    ).unionByName(days.join(people, "email"), allowMissingColumns=True)
    timeline = Window.partitionBy("customer_id").orderBy(
        "day", F.col("campaign_id").isNull(), "responded_at",
        F.col("response_id").try_cast("decimal(38,0)"), "response_id")
    return events.select("email", "day", "orders", "amount", "campaign_id",
                         F.lag("campaign_id").over(timeline).alias("before"),
                         F.lead(F.col("campaign_id").isNull()).over(timeline).alias("after_order"))


def count_steps(events: DataFrame) -> DataFrame:
    """(source, target, converts, n): steps between campaigns; a null source is the start, a null target an end."""
    def step(source, target, converts):
        return F.struct(source.alias("source"), target.alias("target"), converts.alias("converts"))
    none, campaign = F.lit(None).cast("string"), F.col("campaign_id")
    last = F.coalesce("after_order", F.lit(True))
    steps = F.array(step(F.col("before"), campaign, F.lit(False)),
                    F.when(last, step(campaign, none, F.col("after_order").isNotNull())))
    return events.where("campaign_id is not null").select(F.inline(F.array_compact(steps))) \
        .groupBy("source", "target", "converts").agg(F.count("*").alias("n"))


def removal_effects(steps: list[tuple[str | None, str | None, bool, int]]) -> dict[str, float]:
    """For each campaign, the share of conversions lost if reaching it ended a path without one.

    With N the expected visits between campaigns, the chance of ever reaching c
    is that of its visits over N[c, c]; what converts from there is lost.
    """
    names = sorted({t for _, t, _, _ in steps if t is not None})
    at = {name: k for k, name in enumerate(names)}
    size = len(names)
    # Row ``size`` is the start, column ``size`` a conversion; paths that end in nothing only count in the totals.
    chances, totals = np.zeros((size + 1, size + 1)), np.zeros(size + 1)
    for source, target, converts, n in steps:
        row = at.get(source, size)
        totals[row] += n
        if target is not None or converts:
            chances[row, at.get(target, size)] += n
    if not size:
        return {}
    chances /= totals[:, None]
    visits = np.linalg.inv(np.eye(size) - chances[:size, :size])
    converting = visits @ chances[:size, size]
    reached = chances[size, :size] @ visits / visits.diagonal()
    overall = chances[size, :size] @ converting
    lost = reached * converting / overall if overall > 0 else np.zeros(size)
    return dict(zip(names, lost.tolist(), strict=True))


def campaign_removal_attribution(events: DataFrame, completed: DataFrame) -> DataFrame:
    """Order revenue credited to campaigns by their removal effect.

    ``events`` come from ``path_events``. Orders that end a path are shared out,
    each once, also if several customers have its email; all other orders form
    the row without a campaign. The chain has one state for each campaign, so
    only counts of steps between campaigns leave the cluster.
    """
    effects = removal_effects([tuple(r) for r in count_steps(events).collect()])
    every = completed.agg(F.count("*").alias("orders"), F.sum("total_amount").alias("amount")).first()
    ended = events.where("campaign_id is null and before is not null") \
        .select("email", "day", "orders", "amount").distinct() \
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount")).first()
    shared, whole = float(ended.amount or 0), sum(effects.values())
    rows = [(name, effect, shared * effect / whole if whole else 0.0) for name, effect in effects.items()]
    if every.orders > (ended.orders or 0):
        rows.append((None, None, float((every.amount or 0) - (ended.amount or 0))))
    return events.sparkSession.createDataFrame(rows, "campaign_id string, removal_effect double, revenue double")

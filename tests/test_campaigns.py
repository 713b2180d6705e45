"""Campaign reports, attribution and the click model against plain-Python versions on small, made-up logs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from bidscope.operators import attribution, campaigns, click_model, identity, joins
from bidscope.plans import jobs
from tests.conftest import make_log

DAY = "2026-03-02"


def test_events_take_the_latest_earlier_request(spark):
    request, shown, clicked = {"requestmode": 1}, {"requestmode": 2}, {"requestmode": 3}
    at = {k: f"{DAY} 10:00:{k:02}" for k in range(60)}
    rows = [
        {**request, "sessionid": "a", "requestdate": at[1]},
        {**request, "sessionid": "a", "requestdate": at[5]},
        {**request, "sessionid": "a", "requestdate": at[5]},  # a tie must not multiply events
        {**shown, "sessionid": "a", "requestdate": at[5]},
        {**shown, "sessionid": "a", "requestdate": at[5]},  # a repeated event keeps both rows
        {**clicked, "sessionid": "a", "requestdate": at[0]},  # before every request
        {**clicked, "sessionid": "a", "requestdate": "2026-02-30 10:00:00"},  # no such day
        {**request, "sessionid": "b", "requestdate": "nonsense"},
        {**shown, "sessionid": "b", "requestdate": at[9]},
        {**clicked, "sessionid": "A", "requestdate": "2026-03-03 00:00:00"},
    ]
    got = {tuple(r)[:5]: 0 for r in attribution.attribute_events_to_requests(make_log(spark, rows)).collect()}
    assert got.keys() == {
        ("a", 2, at[5], at[5], 0),
        ("a", 3, at[0], None, None),
        ("a", 3, None, None, None),
        ("b", 2, at[9], None, None),
        ("A", 3, "2026-03-03 00:00:00", None, None),
    }
    assert attribution.attribute_events_to_requests(make_log(spark, rows)).count() == 6


def test_a_reused_session_is_counted_before_it_is_dealt(spark):
    rows = [{"sessionid": "hot", "requestmode": 1 + i % 3, "requestdate": f"{DAY} 10:00:{i % 7:02}"} for i in range(5000)]
    found = attribution.attribute_events_to_requests(make_log(spark, rows))
    assert found.count() == sum(r["requestmode"] != 1 for r in rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(sessionid#") == 2 and "partial_count" in plan


def test_rows_repeat_as_often_as_asked(spark):
    rows = spark.createDataFrame([("a", 1), ("b", joins.REPEAT_STEP), ("c", 2 * joins.REPEAT_STEP + 1)], "k string, n long")
    assert {r.k: r["count"] for r in joins.repeat_rows(rows, "n").groupBy("k").count().collect()} == {r.k: r.n for r in rows.collect()}


def test_frequencies_count_persons_over_their_devices(spark):
    seen = {"requestmode": 2, "iseffective": 1, "adorderid": 7}
    log = make_log(spark, [{**seen, "imei": "x", "mac": "y"}, {**seen, "mac": "y"}, {**seen, "imei": "z"}, seen, {**seen, "imei": "z", "adorderid": 0}])
    rows = campaigns.order_reach_frequency(log, identity.identity_components(log)).collect()
    assert sorted(tuple(r) for r in rows) == [(7, 1, 1), (7, 2, 1)]


def closest_rising_curve(bids, wins):
    """At each price, the largest over all stretches that begin before it of the smallest share of a stretch that ends after it."""
    n = len(bids)

    def share(a, b):
        return sum(wins[a : b + 1]) / sum(bids[a : b + 1])

    return [max(min(share(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]


def test_win_chances_are_the_closest_rising_curve(spark):
    rng = random.Random(2)
    base = {"iseffective": 1, "isbilling": 1, "isbid": 1, "adorderid": 1}
    rows = [
        {**base, "adspacetype": slot, "bidprice": float(rng.randint(0, 12)), "iswin": int(rng.random() < 0.5)} for slot in (1, 2, -1) for _ in range(60)
    ]
    rows += [{**base, "adspacetype": 1, "bidprice": p, "iswin": 1} for p in (float("nan"), -0.0, 0.0, float("inf"))]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        found = campaigns.win_chance_by_bid_price(make_log(spark, rows)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for slot in (1, 2, -1):
        mine = sorted((r for r in found if r.adspacetype == slot), key=lambda r: r.bidprice)
        kept = [r for r in rows if r["adspacetype"] == slot and not math.isnan(r["bidprice"])]
        assert [(r.bidprice, r.bids, r.wins) for r in mine] == [
            (p, sum(r["bidprice"] == p for r in kept), sum(r["iswin"] for r in kept if r["bidprice"] == p)) for p in sorted({r["bidprice"] for r in kept})
        ]
        assert [r.win_chance for r in mine] == pytest.approx(closest_rising_curve([r.bids for r in mine], [r.wins for r in mine]))


def test_wins_add_up_over_the_curve(spark, sf0001):
    rows = jobs.win_chance_by_bid_price(spark, sf0001).collect()
    assert sum(r.bids * r.win_chance for r in rows) == pytest.approx(sum(r.wins for r in rows))


def fitted_chances(examples, requests):
    """The same minimum by Newton steps on a dense matrix; an example is its traits and whether it was clicked."""
    values = sorted({(i, v) for traits, _ in examples for i, v in enumerate(traits)}, key=repr)
    place = {v: n for n, v in enumerate(values, 1)}

    def switches(traits):
        row = np.zeros(len(values) + 1)
        row[[0, *(place[i, v] for i, v in enumerate(traits) if (i, v) in place)]] = 1
        return row

    x, y = np.array([switches(t) for t, _ in examples]), np.array([float(c) for _, c in examples])
    free = np.append(0, np.ones(len(values)))
    w = np.zeros(len(values) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(free), x.T @ (p - y) + free * w)
    return [1 / (1 + math.exp(-switches(t) @ w)) for t in requests]


def test_click_chances_are_the_penalised_minimum(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        traits = {"appid": rng.choice(["a", "b", "c", None, ""]), "adspacetype": rng.randint(1, 3), "client": rng.randint(1, 2), "devicetype": 1}
        shown = {**traits, "sessionid": f"s{i % 300}", "requestmode": 2, "iseffective": 1}
        rows.append(shown)
        if rng.random() < (0.5 if traits["appid"] == "a" else 0.15):
            rows.append({**shown, "requestmode": 3})
    rows += [{"sessionid": f"q{i}", "requestmode": 1, "appid": a, "adspacetype": 1 + i % 3} for i, a in enumerate(["a", "b", None, "unseen"])]
    clicked = {r["sessionid"] for r in rows if r["requestmode"] == 3}

    def traits(r):
        return tuple(r.get(c, "" if c == "appid" else 0) for c in click_model.TRAITS)

    examples = [(traits(r), r["sessionid"] in clicked) for r in rows if r["requestmode"] == 2]
    requests = [r for r in rows if r["requestmode"] == 1]
    got = {r.sessionid: r.click_chance for r in click_model.score_click_chance(make_log(spark, rows)).collect()}
    assert [got[r["sessionid"]] for r in requests] == pytest.approx(fitted_chances(examples, [traits(r) for r in requests]), abs=1e-6)


def test_no_click_chances_without_both_outcomes(spark):
    rows = [{"requestmode": 2, "iseffective": 1}, {"requestmode": 1}]
    scored = click_model.score_click_chance(make_log(spark, rows))
    assert scored.columns == ["sessionid", "click_chance"] and scored.count() == 0

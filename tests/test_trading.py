"""Price curves, rewards, copies of a market and merged summaries on made-up values."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators import approx as ap
from marketlens.operators import trading as tr
from tests.builders import ts

DAY = 86_400
RUN = 1_793_491_500  # 2026-11-01 00:05 UTC


def test_rewards_ignore_what_is_no_number(spark):
    """One token earns, one has no mid; malformed terms give no row."""
    token = "array<struct<token_id:string,outcome:string,price:double,winner:boolean>>"
    two = [("a", "Yes", None, None), ("b", "No", None, None), ("a", "Again", None, None), ("", "None", None, None)]
    terms = {"pays": '{"rates": [{"rewards_daily_rate": 6}, {"rewards_daily_rate": "9"}, {}, null], "min_size": 10, "max_spread": 2}',
             "no book": '{"rates": [{"rewards_daily_rate": 1.5}]}', "broken": '{"rates": [{"rewards', "none": None, "list": "[1]",
             "zero": '{"rates": null, "min_size": 5}'}
    markets = spark.createDataFrame([(q, "?", True, RUN + DAY, two if q == "pays" else [("z", "Yes", None, None)], t) for q, t in terms.items()],
                                    f"question_id string, question string, accepting_orders boolean, end_date_iso long, tokens {token}, rewards string")
    books = spark.createDataFrame([
        ("a", 5, RUN, "bid", {"0.9": 99.0}), ("a", 6, RUN, "bid", {"0.48": 10.0, "0.49": 9.0, "0.4": 50.0}), ("a", 6, RUN, "ask", {"0.52": 20.0}),
        ("b", 6, RUN, "bid", {"0.5": 70.0}), ("z", 5, RUN - DAY, "bid", {"0.5": 1.0})],
        "token_id string, timestamp_unix long, retrieve_time long, side string, orderbook map<string,double>")
    rows = {r["question_id"]: tuple(r)[2:] for r in tr.liquidity_rewards(markets, books, RUN).collect()}
    assert rows == {"pays": (6.0, 10.0, 2.0, 20.0, 0.3), "no book": (1.5, 0.0, 0.0, None, None)}


def test_outcomes_are_bought_in_the_cheapest_market(spark):
    token = "array<struct<outcome:string>>"
    markets = spark.createDataFrame([
        ("q2", "Will  it rain? ", RUN, [("Yes",), ("No",)]), ("q1", "will it rain?", RUN + 60, [("no",), ("YES",)]),
        ("q3", "Will it rain?", RUN + 5 * DAY, [("Yes",), ("No",)]), ("q4", "Will it rain?", RUN, [("Yes",), (None,)])],
        f"question_id string, question string, end_date_iso long, tokens {token}")
    prices = [("q2", "a", "Yes", 0.5), ("q2", "b", "No", 0.45), ("q1", "c", "no", 0.45), ("q1", "d", "YES", 0.6), ("q3", "e", "Yes", 0.1),
              ("q4", "f", "Yes", 0.1)]
    asks = spark.createDataFrame([(*p, ts(RUN)) for p in prices] + [("q1", "c", "no", 0.3, ts(RUN + DAY))],
                                 "question_id string, token_id string, outcome string, ask_price double, retrieve_time timestamp")
    rows = tr.cross_market_arbitrage(markets, asks).orderBy("token_id").collect()
    assert [(r["group_id"], r["question_id"], r["token_id"], r["outcome"]) for r in rows] == [("q1", "q2", "a", "Yes"), ("q1", "q1", "c", "no")]
    assert rows[0]["cost"] == pytest.approx(0.95) and rows[0]["profit"] == pytest.approx(0.05)


def test_merged_summaries_stay_within_their_errors(spark):
    """Three days with overlapping tokens, one day without spreads, and a gap of dates."""
    days = {0: range(0, 3000), 1: range(1500, 6000), 5: range(5000, 5010), 9: range(10)}
    rows = [(f"t{i}", ts(RUN + d * DAY), None if d == 9 else ((i * 7919) % 1000) / 1000) for d, tokens in days.items() for i in tokens]
    tracker = spark.createDataFrame(rows, "token_id string, retrieve_time timestamp, market_spread double")
    got = ap.rolling_activity(ap.daily_summaries(tracker), (1, 7)).collect()
    assert {(r["last_day"].day - 1, r["days"]) for r in got} == set(itertools.product(days, (1, 7)))
    for r in got:
        last = r["last_day"].day - 1
        inside = [(t, s) for t, at, s in rows if last - r["days"] < at.day - 1 <= last]
        spreads = sorted(s for _, s in inside if s is not None)
        assert (r["books"], r["spreads"]) == (len(inside), len(spreads))
        assert r["tokens"] == pytest.approx(len({t for t, _ in inside}), rel=0.05)
        for q, value in ((0.5, r["median_spread"]), (0.9, r["p90_spread"])):
            if not spreads:
                assert value is None
                continue
            n, rank = len(spreads), -(-len(spreads) * int(q * 10) // 10)
            first, last_rank = spreads.index(value) + 1, n - spreads[::-1].index(value)
            assert first - 0.01 * n <= rank <= last_rank + 0.01 * n

"""Capacity, settlement, as-of lookups and model evaluation on small made-up markets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators import arbitrage as arb
from marketlens.operators import books as bk
from marketlens.operators import classifier as cl
from marketlens.operators import history as hi
from marketlens.operators import normalize as nz
from marketlens.operators import reconcile as rc
from marketlens.sources.landing import market_entries
from tests.builders import book, books_df, market, pages_df, ts

DAY = 86_400
RUN = 1_793_491_500  # 2026-11-01 00:05 UTC


def capacity_of(spark, markets, books):
    m = nz.load_markets(market_entries(pages_df(spark, [(1, RUN - 300, markets)])))
    b = nz.load_books(nz.normalize_books(books_df(spark, books)))
    return arb.arbitrage_capacity(arb.build_arbitrage(arb.best_asks(bk.token_run_quotes(m, b))), m, b)


def test_capacity_follows_both_price_curves(spark):
    """The first question buys ten pairs; in the second only an older book of the run was cheap."""
    markets = [market("q1"), market("q2", tokens=(("t3", "Yes"), ("t4", "No"))), market("q3", tokens=(("t5", "Yes"), ("t6", "No")))]
    books = [book("t2", RUN, asks=[("0.40", "10"), ("0.50", "10")], market=None, asset=None),
             book("t1", RUN, asks=[("0.45", "5"), ("0.52", "20")], market=None),
             book("t3", RUN, asks=[("0.30", "8")]), book("t4", RUN, asks=[("0.30", "8")], book_ms=RUN * 1000),
             book("t4", RUN, bids=[("0.60", "8")], book_ms=(RUN + 60) * 1000),
             book("t5", RUN, asks=[("0.3", "0"), ("0.4", "3")]), book("t6", RUN, asks=[("0.5", "2"), ("0.55", "9")])]
    rows = {r["question_id"]: r for r in capacity_of(spark, markets, books).collect()}
    assert [round(rows["q1"][c], 9) for c in ("pairs", "cost", "profit")] == [10, 8.85, 1.15]
    assert [rows["q2"][c] for c in ("pairs", "cost", "profit")] == [0, 0, 0]
    assert [round(rows["q3"][c], 9) for c in ("pairs", "cost", "profit")] == [3, 2.75, 0.25]


def test_backtest_settles_trades(spark):
    """A third outcome pays nothing; an open question costs but is not yet counted as a loss."""
    schema = "question_id string, retrieve_time timestamp, outcomes array<string>, pairs double, cost double"
    trades = spark.createDataFrame([("won", ts(RUN), ["No", "Yes"], 10.0, 9.0), ("third", ts(RUN), ["A", "B"], 5.0, 4.0),
                                    ("open", ts(RUN + DAY), ["No", "Yes"], 2.0, 1.5), ("none", ts(RUN + DAY), ["No", "Yes"], 0.0, 0.0),
                                    ("won", ts(RUN + 2 * DAY), ["No", "Yes"], 1.0, 0.5)], schema)
    winners = spark.createDataFrame([("won", "YES"), ("third", "C")], "question_id string, winner string")
    rows = arb.arbitrage_backtest(trades, winners).orderBy("retrieve_time").collect()
    assert [tuple(r)[1:] for r in rows] == [(2, 2, 13.0, 0.0, 10.0, -3.0, -3.0), (1, 0, 0.0, 1.5, 0.0, 0.0, -3.0),
                                            (1, 1, 0.5, 0.0, 1.0, 0.5, -2.5)]


def test_resolution_needs_exactly_one_winner(spark):
    three = (("a", "A"), ("b", "B"), ("c", "C"))
    pages = pages_df(spark, [(1, RUN, [market("q", winners=[True, False]), market("two", tokens=three, winners=[True, True, None]),
                                       market("reopened", winners=[True, False])]),
                             (2, RUN + DAY, [market("reopened"), market("q", winners=[False, True]), market("", winners=[True, False])])])
    got = {r["question_id"]: r["winner"] for r in hi.resolutions(market_entries(pages)).collect()}
    assert got == {"q": "No"}


def test_books_keep_the_text_of_their_time(spark):
    pages = pages_df(spark, [(1, RUN, [market("q1", question="Old?")]), (2, RUN + DAY, [market("q1", question="New?", tokens=(
        ("t1", "Up"), ("t1", "Down"), ("", "None")))])])
    books = nz.load_books(nz.normalize_books(books_df(spark, [
        book("t1", RUN - 60, bids=[("0.1", "1")]), book("t1", RUN, bids=[("0.2", "1")]), book("t2", RUN + 2 * DAY),
        book("t1", RUN + 2 * DAY, asks=[("0.3", "1")]), book("", RUN + DAY), book("x", RUN + DAY)])))
    rows = hi.books_as_listed(bk.book_time_series(books), market_entries(pages)).orderBy("token_id", "book_time").collect()
    assert [(r["token_id"], r["question"], r["outcome"], r["best_bid"]) for r in rows] == [
        ("t1", "Old?", "Yes", 0.2), ("t1", "New?", "Up", None), ("t2", "Old?", "No", None)]


def test_evaluation_measures(spark):
    """Three tokens in two buckets, and a horizon without tokens."""
    rows = spark.createDataFrame([(1, 1.0, 1.0, 0.5), (1, 0.0, 0.92, 0.4), (1, 0.0, 0.1, 0.4)],
                                 "horizon_days int, label double, win_probability double, last_mid double")
    got = {r["horizon_days"]: r for r in cl.evaluate(rows, (1, 3)).collect()}
    one = got[1]
    assert (one["tokens"], one["winners"]) == (3, 1)
    assert one["accuracy"] == pytest.approx(2 / 3) and one["brier"] == pytest.approx((0.92 ** 2 + 0.01) / 3)
    assert one["calibration_error"] == pytest.approx((abs(1 - 1.92) + 0.1) / 3)
    assert one["mid_accuracy"] == pytest.approx(2 / 3) and one["mid_calibration_error"] == pytest.approx((0.5 + 0.8) / 3)
    assert tuple(got[3])[1:] == (0, 0, None, None, None, None, None, None)
    blind = cl.evaluate(rows.withColumn("win_probability", F.lit(None).cast("double")), (1,)).first()
    assert blind["brier"] is None and blind["accuracy"] is None and blind["mid_brier"] is not None


def test_coverage_of_a_day(spark):
    entries = market_entries(pages_df(spark, [(1, RUN, [
        market("q1", tokens=(("t1", "Yes"), ("t2", "No"), ("t3", "Maybe"), ("", "Other")), tags=["Crypto", None]),
        market("q2", tokens=(("u1", "Yes"),), tags=[" crypto"]), market("q3", tokens=(("u2", "Yes"),), accepting=None),
        market("q4", tokens=(("u3", "Yes"),), end="2026-10-01T00:00:00Z")]), (2, RUN + DAY, [])]))
    asked = books_df(spark, [book("t1", RUN, status=500), book("t1", RUN + 5), book("t2", RUN, status=404), book("u1", RUN),
                             book("t3", RUN + 2 * DAY)])
    states = rc.request_states(rc.expected_books(entries, ("crypto",)), asked)
    rows = rc.book_coverage(states, pages_df(spark, [(1, RUN, []), (2, RUN + DAY, [])])).orderBy("run_date").collect()
    assert [tuple(r)[1:] for r in rows] == [(3, 1, 1, 1, 1), (0, 0, 0, 0, 0), (0, 0, 0, 0, 1)]

"""Key checks, calibration and book loads on small landings made up for the tests."""

import datetime as dt

from marketlens.operators import audits as au
from marketlens.operators import normalize as nz
from marketlens.operators import reports as rp
from marketlens.schemas import SPOT_DEPTH
from marketlens.sources.landing import market_entries, read_spot_depth
from tests.builders import book, books_df, market, pages_df, ts

DAY = 1_796_000_000


def test_market_keys_repeated_in_a_fetch_or_missing(spark):
    blank = market("x") | {"question_id": None}
    pages = pages_df(spark, [(1, DAY, [market("a"), market("b"), blank]), (2, DAY + 3, [market("b"), market("c")]),
                             (3, DAY + 86_400, [market("a")])])
    found = {(r.fetch_date, r.question_id, r.n) for r in au.market_key_violations(market_entries(pages)).collect()}
    day = dt.datetime.fromtimestamp(DAY, dt.timezone.utc).date()
    assert found == {(day, "b", 2), (day, None, 1)}


def test_spot_keys_held_by_several_snapshots(spark):
    def depth(pair, at, update, bids):
        return {"currency_pair": pair, "retrieve_time": at, "last_update_id": update, "bids": bids, "asks": [["9.0", "1.0"]],
                "landed_at": ts(at + update)}
    rows = [depth("BTCUSDC", DAY, 1, [["5.0", "1.0"], ["4.0", "1.0"]]), depth("btcusdc", DAY, 2, [["5.0", "2.0"]]),
            depth("ETHUSDC", DAY, 1, [["5.0", "1.0"]]), depth("BTCUSDC", DAY + 1, 1, [["5.0", "1.0"]])]
    levels = read_spot_depth(spark.createDataFrame(rows, SPOT_DEPTH))
    found = {(r.currency_pair, r.retrieve_time, r.side, float(r.price), r.n) for r in au.spot_key_violations(levels).collect()}
    assert {(pair, at, price, n) for pair, at, _, price, n in found} == {("BTCUSDC", DAY, 5.0, 2), ("BTCUSDC", DAY, 9.0, 2)}


def test_only_contested_snapshots_are_unnested(spark):
    def depth(pair, at, update, bids, asks=()):
        return {"currency_pair": pair, "retrieve_time": at, "last_update_id": update, "bids": bids, "asks": list(asks),
                "landed_at": ts(at)}
    one = [["5.0", "1.0"], ["4.0", "1.0"]]
    rows = [depth("BTCUSDC", DAY, 1, one), depth(" btcusdc", DAY, 2, one),           # one pair and time
            depth("ETHUSDC", DAY, 3, one), depth("BTCUSDC", DAY + 1, 4, one),        # alone
            depth("SOLUSDC", DAY, 5, one, [["7.0", "1.0"], ["7.00", "2.0"]]),         # one price in two forms
            depth("SOLUSDC", DAY + 1, 6, [["0.0", "1.0"], ["-0.0", "2.0"]]),
            depth("SOLUSDC", DAY + 2, 7, [["x", "1.0"], [None, "2.0"]]), depth("SOLUSDC", DAY + 3, 8, None)]
    landed = spark.createDataFrame(rows, SPOT_DEPTH)
    contested = au.contested_snapshots(landed)
    assert sorted(r.last_update_id for r in contested.collect()) == [1, 2, 5, 6, 7]
    every, few = (au.spot_key_violations(read_spot_depth(d)).collect() for d in (landed, contested))
    assert sorted(map(str, every)) == sorted(map(str, few)) and len(few) == 5


def test_calibration_by_last_mid(spark):
    tracker = spark.createDataFrame(
        [("q1", "a", 0.2, False, 1), ("q1", "a", 0.91, True, 2), ("q1", "b", 0.09, False, 2), ("q2", "c", 0.95, False, 2),
         ("q2", "d", 1.0, True, 2), ("q2", "d", None, True, 3), ("open", "e", 0.5, False, 2)],
        "question_id string, token_id string, list_price double, winner boolean, retrieve_time long") \
        .selectExpr("*", "'x' AS asset_id", "'m' AS market_id")
    markets = spark.createDataFrame([("q1", [(True,), (False,)]), ("q2", [(False,), (True,)]), ("open", [(False,), (None,)])],
                                    "question_id string, tokens array<struct<winner: boolean>>")
    found = {r.bucket: (r.tokens, r.winners, round(r.win_rate, 6), round(r.mean_mid, 6))
             for r in rp.resolution_calibration(tracker, markets).collect()}
    assert found == {0: (1, 0, 0.0, 0.09), 9: (3, 2, 0.666667, 0.953333)}


def test_newest_books_load_like_all_books(spark):
    level = [("0.5", "1")]
    rows = [book("t", DAY, level, book_ms=1000), book("t", DAY + 9, [], level, book_ms=1000),            # a later run wins
            book("u", DAY, level, landed=DAY + 1), book("u", DAY, level * 2, landed=DAY + 2),             # a later landing
            book("v", DAY, level, hash_="a"), book("v", DAY, [("0.4", "1")], hash_="b"),                  # a greater hash
            book("w", DAY, level), book("w", DAY, [*level, ("0.4", "1")]), book("w", DAY, level) | {"market": None},  # ties
            book("x", DAY, level) | {"hash": None}, book("x", DAY, [("0.3", "1")]), book("y", DAY, status=500)]
    landed = books_df(spark, rows)
    newest = nz.newest_books(landed)
    assert newest.count() == 2 * (1 + 1 + 1 + 3 + 1)
    assert sorted(map(str, nz.load_books(newest).collect())) == sorted(map(str, nz.load_books(nz.normalize_books(landed)).collect()))


def test_books_are_shuffled_once_and_before_their_maps_are_built(spark):
    plan = nz.load_books(nz.newest_books(books_df(spark, [book("t", DAY)])))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "map_from_entries" in plan.split("Exchange hashpartitioning")[0]
    assert "map_from_entries" not in plan.split("Exchange hashpartitioning")[1]

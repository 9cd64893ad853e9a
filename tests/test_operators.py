"""Operators on hand-built rows: book maps, keyed loads, quotes, arbitrage and movers."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators import arbitrage as arb
from marketlens.operators import books as bk
from marketlens.operators import catalog as cat
from marketlens.operators import normalize as nz
from marketlens.operators import reports as rp
from marketlens.sources.landing import market_entries
from marketlens.sources.store import upsert
from tests.builders import book, books_df, market, pages_df

RUN = 1795000000


def typed_markets(spark, markets):
    return nz.load_markets(market_entries(pages_df(spark, [(1, RUN - 100, markets)])))


def test_book_map_keeps_later_repeat_and_shortest_keys(spark):
    b = books_df(spark, [book("t1", RUN, bids=[("0.5", "1"), ("0.40", "3"), ("0.5", "2")],
                              asks=[("0.6", "x")])])
    rows = {r["side"]: r["orderbook"] for r in nz.normalize_books(b).collect()}
    assert rows["bid"] == {"0.4": 3.0, "0.5": 2.0}
    assert rows["ask"] == {"0.6": None}


def test_book_time_rounds_half_even_and_prefers_level_times(spark):
    b = books_df(spark, [
        book("t1", RUN, bids=[("0.5", "1")], book_ms=1706399999500),
        book("t2", RUN, bids=[("0.5", "1", "1706399998400")], asks=[("0.6", "1", "1706399997600")],
             book_ms=1706399999500),
        book("t3", RUN, book_ms=1706399998500),
    ])
    got = {r["token_id"]: r["timestamp_unix"] for r in nz.normalize_books(b).collect()}
    assert got == {"t1": 1706400000, "t2": 1706399998, "t3": 1706399998}


def test_failed_and_timeless_books_are_dropped(spark):
    rows = [book("t1", RUN, status=404), book("t2", RUN, bids=[("0.5", "1")])]
    rows[1]["timestamp"] = None
    assert nz.normalize_books(books_df(spark, rows)).count() == 0


def test_load_books_prefers_latest_run_then_landing(spark):
    b = books_df(spark, [
        book("t1", RUN, bids=[("0.1", "1")], book_ms=RUN * 1000, landed=RUN + 10),
        book("t1", RUN + 86400, bids=[("0.2", "1")], book_ms=RUN * 1000, landed=RUN + 5),
        book("t1", RUN + 86400, bids=[("0.3", "1")], book_ms=RUN * 1000, landed=RUN + 7),
    ])
    bid = nz.load_books(nz.normalize_books(b)).where("side = 'bid'").collect()
    assert len(bid) == 1 and bid[0]["orderbook"] == {"0.3": 1.0}


def test_upsert_is_idempotent(spark):
    b = books_df(spark, [book("t1", RUN, bids=[("0.1", "1")]), book("t2", RUN, asks=[("0.2", "1")])])
    batch = nz.normalize_books(b)
    once = nz.load_books(batch)
    twice = nz.load_books(batch, once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_has_tokens_rule(spark):
    cases = {"a": [("", "Yes"), ("", "No")], "b": [("", "Yes"), ("t1", "No")],
             "c": [(None, "Yes")], "d": []}
    ms = [market(q, tokens=t) for q, t in cases.items()]
    ms.append({**market("e"), "tokens": None})
    entries = market_entries(pages_df(spark, [(1, RUN, ms)]))
    kept = {r["question_id"] for r in nz.filter_has_tokens(entries).collect()}
    assert kept == {"b", "c"}


def test_load_markets_keeps_latest_fetch_and_drops_expired(spark):
    pages = [(2, RUN + 86400, [market("q1", question="new")]),
             (1, RUN, [market("q1", question="old"), market("q2", end="2026-01-01T00:00:00Z"),
                       market("q3", end="2026-12-31")])]
    rows = nz.load_markets(market_entries(pages_df(spark, pages))).collect()
    assert [(r["question_id"], r["question"]) for r in rows] == [("q1", "new")]
    assert rows[0]["token_price"] == "0.5, 0.5" and rows[0]["token_winner"] == "False, False"
    assert rows[0]["fpmm"] is None


def test_watched_tags_match_whole_tags_ignoring_case(spark):
    ms = [market("a", tags=["Bitcoin Prices"]), market("b", tags=[" Sports"]),
          market("c", tags=["SPORTS"]), market("d", tags=None), market("e", tags=[None, "crypto"]),
          market("f", tags=["crypto"], accepting=None)]
    got = {r["question_id"] for r in cat.tagged_open_markets(typed_markets(spark, ms),
                                                             ("sports", "bitcoin", "crypto")).collect()}
    assert got == {"c", "e"}


def quotes_for(spark, markets, books):
    m = typed_markets(spark, markets)
    b = nz.load_books(nz.normalize_books(books_df(spark, books)))
    return m, b, bk.token_run_quotes(m, b)


def test_price_tracker_example(spark):
    _, b, quotes = quotes_for(spark, [market("q1")], [
        book("t1", RUN, bids=[("0.40", "10"), ("0.45", "5")], asks=[("0.55", "7"), ("0.60", "3")])])
    row = bk.price_tracker(quotes).where("token_id = 't1'").first()
    assert (row["bid_price"], row["ask_price"]) == (0.45, 0.55)
    assert abs(row["market_spread"] - 0.10) < 1e-12 and abs(row["list_price"] - 0.5) < 1e-12
    assert (row["bid_shares"], row["ask_shares"]) == (15.0, 10.0)


def test_price_tracker_equals_level_grain_computation(spark, sf001):
    from marketlens.plans import common as C
    from tests.compare import norm
    m, b = C.markets(spark, sf001), C.books(spark, sf001)
    fast = bk.price_tracker(bk.token_run_quotes(m, b))
    side, price, shares = F.lower("side"), F.col("price"), F.col("shares")
    slow = bk.price_tracker(bk.order_levels(m, b).groupBy(*bk.TRACKER_KEY).agg(
        F.min(F.when(side == "ask", price)).alias("ask_price"), F.max(F.when(side == "bid", price)).alias("bid_price"),
        F.sum(F.when(side == "bid", shares)).alias("bid_shares"), F.sum(F.when(side == "ask", shares)).alias("ask_shares")))
    assert sorted(map(norm, map(tuple, fast.collect())), key=repr) == \
        sorted(map(norm, map(tuple, slow.collect())), key=repr)


def test_arbitrage_examples(spark):
    ms = [market("q1"), market("q2", tokens=(("a", "A"), ("b", "B"), ("c", "C"))),
          market("q3", tokens=(("s", "Yes"),))]
    bs = [book("t1", RUN, asks=[("0.7", "5")]), book("t2", RUN, asks=[("0.2", "5")]),
          book("a", RUN, asks=[("0.3", "1")]), book("b", RUN, asks=[("0.3", "1")]),
          book("c", RUN), book("s", RUN, asks=[("0.4", "1")])]
    _, _, quotes = quotes_for(spark, ms, bs)
    rows = {r["question_id"]: r for r in arb.build_arbitrage(arb.best_asks(quotes)).collect()}
    assert rows["q1"]["outcomes"] == ["No", "Yes"]
    assert (rows["q1"]["yes_price"], rows["q1"]["no_price"], rows["q1"]["is_arbitrage"]) == (0.7, 0.2, 1)
    assert rows["q2"]["outcomes"] == ["A", "B"] and rows["q2"]["is_arbitrage"] == 1
    assert rows["q3"]["yes_price"] is None and rows["q3"]["yes_instances"] == 0
    assert rows["q3"]["is_arbitrage"] == 0
    opp = arb.arbitrage_opportunities(arb.build_arbitrage(arb.best_asks(quotes))).collect()
    assert [(r["rank"], r["question_id"]) for r in opp] == [(1, "q2"), (2, "q1")]
    assert abs(opp[1]["guaranteed_profit_percentage"] - 10) < 1e-9


def test_movers_example(spark):
    bs = [book("t1", RUN + i * 86400, bids=[(str(m - 0.05), "1")], asks=[(str(m + 0.05), "1")])
          for i, m in enumerate((0.2, 0.4, 0.5))]
    _, _, quotes = quotes_for(spark, [market("q1")], bs)
    movers = rp.token_movers(bk.price_tracker(quotes)).collect()
    assert len(movers) == 1
    assert abs(movers[0]["price_change"] - 0.1) < 1e-9 and abs(movers[0]["pct_change"] - 25) < 1e-9


def test_upsert_tie_break_is_deterministic(spark):
    rows = spark.createDataFrame([("k", 1, "a"), ("k", 1, "b"), ("j", 2, "c")], "key string, o int, v string")
    got = upsert(None, rows, ["key"], [F.col("o").desc(), F.col("v").desc()])
    assert sorted((r["key"], r["v"]) for r in got.collect()) == [("j", "c"), ("k", "b")]


def test_ranked_numbers_rows_in_order_across_partitions(spark):
    from marketlens.operators.snapshots import ranked
    from marketlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("v"), F.col("id").alias("k"))
    out = ranked(df, [F.col("v").desc(), F.col("k").asc()]).collect()
    got = sorted((r["rank"], r["v"]) for r in out)
    want = list(enumerate(sorted((r["v"] for r in df.collect()), reverse=True), start=1))
    assert got == want


def test_raw_text_tables_type_back_exactly(spark, sf001):
    from marketlens.plans import common as C
    from marketlens.schemas import BOOK_COLUMNS, MARKET_COLUMNS, SPOT_COLUMNS
    from marketlens.sources.store import as_text
    from tests.compare import norm

    def same(a, b):
        return sorted((norm(tuple(r)) for r in a.collect()), key=repr) == \
            sorted((norm(tuple(r)) for r in b.collect()), key=repr)

    books = C.books(spark, sf001)
    assert same(nz.type_books_raw(as_text(books, {"market_id": "market"})), books.select(*BOOK_COLUMNS))
    spot = C.spot(spark, sf001)
    assert same(nz.type_spot_raw(as_text(spot)), spot.select(*SPOT_COLUMNS))
    markets = C.markets(spark, sf001)
    assert same(nz.type_markets_raw(as_text(markets)), markets.select(*MARKET_COLUMNS))


def test_normalize_tags_forms(spark):
    texts = ["['Sports', 'NBA']", '{"Sports","NBA"}', "{Sports,NBA}", '["Sports", "NBA"]', "{}",
             "Sports", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(nz.normalize_tags(F.col("t"))).collect()]
    assert got == [["Sports", "NBA"]] * 4 + [[], None, None]


def test_report_cells(spark):
    import datetime as dt
    from marketlens.operators.display import report_cells

    opportunities = spark.createDataFrame(
        [(1, "It's A, B?", ["a", None, "b"], 0.7, 0.175, 12.5), (2, None, None, None, 0.0005, None)],
        "rank int, question string, tags array<string>, yes_price double, no_price double, guaranteed_profit_percentage double")
    closing = spark.createDataFrame([(1, "Q", None, dt.datetime(2026, 11, 30, 12), 12.0), (2, "Q", "x", None, 1234567.1234567),
                                     (3, "Q", "y", None, -1e-9)],
                                    "rank int, question string, tag string, market_end_date timestamp, hours_until_close double")
    cells = report_cells({"arbitrage_opportunities": opportunities, "closing_by_tag": closing}).collect()
    found = {}
    for report, rank, label, value in cells:
        found.setdefault((report, rank), {})[label] = value
    assert found["arbitrage_opportunities", 1] == {
        "Question": "It's A, B?", "Tags": "a, b", "Yes Price": "0.700", "No Price": "0.175", "Guaranteed Profit %": "12.50%"}
    assert found["arbitrage_opportunities", 2] == {
        "Question": None, "Tags": None, "Yes Price": None, "No Price": "0.001", "Guaranteed Profit %": None}
    assert found["closing_by_tag", 1] == {
        "Question": "Q", "Tags": None, "Market End Date": "2026-11-30 12:00:00 UTC", "Hours until Market Close": "12.0"}
    assert [found["closing_by_tag", i]["Hours until Market Close"] for i in (2, 3)] == ["1234567.123457", "0.0"]


def test_newest_runs_keep_their_books(spark):
    """The newest run loses all its books of listed tokens but one side without prices; older runs count then."""
    books = books_df(spark, [book("t1", 100, asks=[("0.4", "1")]), book("t1", 200, asks=[("0.5", "1")]),
                             book("t1", 300, asks=[("0.6", "1")], book_ms=200_000), book("t1", 400, asks=[("x", "1")]),
                             book("other", 500, asks=[("0.4", "1")])])
    tokens = spark.createDataFrame([("t1",)], "token_id string")
    since = lambda runs: sorted(r.retrieve_time for r in nz.books_since(books, runs, tokens).collect())
    assert since(1) == [300, 400, 500]
    assert since(2) == since(3) == [100, 200, 300, 400, 500]


def test_bad_cells_do_not_stop_a_load(spark):
    """One landing, made up for the test, with a blank id, a late time, a huge price and trailing newlines."""
    from marketlens.functions import text, times

    cells = spark.createDataFrame([(1e30, "2026-12-31T00:00:00Z\n", 10 ** 16), (0.5, "2026-12-31T00:00:00Z", 1796040000),
                                   (1e300, None, None), (1e-7, "x", 0)], "p double, t string, s long")
    got = cells.select(text.decimal_text(F.col("p")), times.strict_iso_timestamp("t").isNotNull(),
                       times.seconds_to_timestamp("s").isNotNull(), times.book_date("s").cast("string")).collect()
    assert [tuple(r) for r in got] == [
        ("1" + "0" * 30 + ".0", False, False, "9999-12-31"), ("0.5", True, True, "2026-11-30"),
        ("1.0E300", False, False, None), ("0.0000001", False, True, "1970-01-01")]


def test_tags_survive_both_notations(spark):
    tags = [["a, b", "it's", 'say "hi"', "back\\slash", "{x}", "[y]", "", None, "é", " Lead", "a, b"], [], None, [None], ["null"]]
    listed, braces = nz.tags_as_text(F.col("tags"))
    rows = spark.createDataFrame([(t,) for t in tags], "tags array<string>").select("tags", listed.alias("l"), braces.alias("b"))
    for r in rows.select("*", nz.normalize_tags(F.col("l")).alias("x"), nz.normalize_tags(F.col("b")).alias("y")).collect():
        assert r.x == r.tags and r.y == r.tags, r
    assert spark.sql("SELECT 'Sports' AS t").select(nz.normalize_tags(F.col("t"))).first()[0] is None

"""Streams give the batch answer whatever the micro-batch cuts, and resume cleanly.

The landing tables are cut into arrival files in landed_at order inside a
scratch folder; the stream reads one file per micro-batch.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marketlens.plans import common as C
from marketlens.plans import streams
from marketlens.operators import arbitrage as arb
from tests.builders import book, books_df, market, pages_df
from tests.compare import norm

TABLES = ("market_pages", "book_snapshots", "spot_depth")


def split_landing(src: str, dst: str, parts: int, upto: int | None = None) -> None:
    """Write each landing table as ``parts`` files ordered by landed_at (the first ``upto``)."""
    for name in TABLES:
        table = pq.read_table(f"{src}/{name}.parquet")
        table = table.take(pc.sort_indices(table, sort_keys=[("landed_at", "ascending")]))
        folder = f"{dst}/{name}.parquet"
        os.makedirs(folder, exist_ok=True)
        size = -(-table.num_rows // parts)
        for i in range(parts if upto is None else upto):
            path = f"{folder}/part-{i:03d}.parquet"
            if not os.path.exists(path):
                pq.write_table(table.slice(i * size, size), path)


def rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


@pytest.fixture()
def landing(odd, scratch, spark):
    dst = os.path.join(scratch, "landing")
    split_landing(odd, dst, parts=4)
    return dst


@pytest.mark.parametrize("job,batch", [
    ("stream_markets", lambda s, d: C.markets(s, d)),
    ("stream_books", lambda s, d: C.books(s, d)),
    ("stream_spot", lambda s, d: C.spot(s, d)),
    ("stream_price_tracker", lambda s, d: C.price_tracker(s, d)),
    ("stream_arbitrage_alerts", lambda s, d: C.arbitrage(s, d).where("is_arbitrage = 1").select(
        "question_id", "market_id", "retrieve_time", arb.profit_pct().alias("profit_pct"))),
])
def test_stream_equals_batch(spark, landing, job, batch):
    streamed = getattr(streams, job)(spark, landing, max_files_per_trigger=1)
    assert rows(streamed) == rows(batch(spark, landing))


def test_stop_and_resume_equals_one_run(spark, odd, scratch):
    dst = os.path.join(scratch, "landing")
    split_landing(odd, dst, parts=4, upto=2)
    first = streams.stream_books(spark, dst, max_files_per_trigger=1)
    assert first.count() > 0
    split_landing(odd, dst, parts=4)
    resumed = streams.stream_books(spark, dst, max_files_per_trigger=1)
    again = streams.stream_books(spark, dst)
    assert rows(resumed) == rows(C.books(spark, dst)) == rows(again)


def land(folder: str, name: str, df, part: str) -> None:
    """One more arrival file of a landing table."""
    path = f"{folder}/{name}.parquet"
    os.makedirs(path, exist_ok=True)
    pq.write_table(df.toArrow(), f"{path}/{part}.parquet")


def test_derived_streams_follow_the_catalogue(spark, scratch):
    day = 86_400
    run = 1_795_000_000

    def expected(job):
        if job == "stream_price_tracker":
            return C.price_tracker(spark, scratch)
        return C.arbitrage(spark, scratch).where("is_arbitrage = 1").select(
            "question_id", "market_id", "retrieve_time", arb.profit_pct().alias("profit_pct"))

    def check():
        found = {}
        for job in ("stream_price_tracker", "stream_arbitrage_alerts"):
            found[job] = rows(getattr(streams, job)(spark, scratch))
            assert found[job] == rows(expected(job))
        return [len(x) for x in found.values()]

    first = market("q1", "Old text?")
    land(scratch, "market_pages", pages_df(spark, [(1, run - 60, [first])]), "a")
    cheap = [book(t, run, bids=[("0.3", "5")], asks=[("0.4", "5")]) for t in ("t1", "t2", "u1", "u2")]
    land(scratch, "book_snapshots", books_df(spark, cheap), "a")
    assert check() == [2, 1]
    # Pages only: another text and winner for q1; q2 is listed after its books.
    late = market("q2", "New?", tokens=(("u1", "Yes"), ("u2", "No")))
    land(scratch, "market_pages", pages_df(spark, [(2, run + day, [market("q1", "New text?", winners=[True, False]), late])]), "b")
    assert check() == [4, 2]
    # Another run, and a book that moves to it from the first one.
    more = [book("t1", run + day, asks=[("0.7", "5")], book_ms=run * 1000), book("t2", run + day, asks=[("0.4", "5")])]
    land(scratch, "book_snapshots", books_df(spark, more), "b")
    check()
    # A token leaves its question.
    land(scratch, "market_pages", pages_df(spark, [(3, run + 2 * day, [market("q2", "New?", tokens=(("u1", "Yes"),))])]), "c")
    check()


def test_late_books_correct_outages(spark, scratch):
    """A late book splits one outage and ends another; a failed request in between is counted once."""
    day, folder = 86_400, os.path.join(scratch, "landing")

    def land(number, books):
        books_df(spark, books).coalesce(1).write.mode("append").parquet(f"{folder}/book_snapshots.parquet")
        return [tuple(r)[3:] for r in streams.stream_book_outages(spark, folder).orderBy("token_id", "last_book").collect()]

    run = 1_793_491_500
    assert land(1, [book("a", run), book("a", run + 5 * day), book("b", run), book("b", run + 2 * day), book("c", run),
                    book("a", run + 3 * day, status=500), book("a", run + 3 * day, status=404)]) == [(120.0, 1), (48.0, 0)]
    late = [book("a", run + 2 * day), book("b", run + day), book("a", run)]
    assert land(2, late) == [(48.0, 0), (72.0, 1)]
    assert land(3, late) == [(48.0, 0), (72.0, 1)]

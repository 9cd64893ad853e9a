"""Small landing rows built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from marketlens.schemas import BOOK_SNAPSHOTS, MARKET_PAGES

UTC = dt.timezone.utc


def ts(epoch: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(epoch, UTC)


def market(qid, question="Q?", tokens=(("t1", "Yes"), ("t2", "No")), end="2026-12-31T00:00:00Z",
           tags=("crypto",), accepting=True, neg_risk=False, neg_risk_market_id=None, winners=None):
    toks = [{"token_id": t, "outcome": o, "price": 0.5,
             "winner": (winners[i] if winners else False)} for i, (t, o) in enumerate(tokens)]
    return {"question_id": qid, "condition_id": "c" + qid, "question": question, "description": "d",
            "market_slug": "s", "end_date_iso": end, "game_start_time": None,
            "accepting_order_timestamp": "2026-10-01T00:00:00Z", "accepting_orders": accepting,
            "active": True, "archived": False, "closed": False, "enable_order_book": True,
            "is_50_50_outcome": False, "neg_risk": neg_risk, "notifications_enabled": False,
            "fpmm": "", "icon": "i", "image": "i", "neg_risk_market_id": neg_risk_market_id,
            "neg_risk_request_id": None, "maker_base_fee": 0, "taker_base_fee": 0,
            "minimum_order_size": 5, "seconds_delay": 0, "minimum_tick_size": 0.01,
            "tags": list(tags) if tags is not None else None, "tokens": toks, "rewards": "{}"}


def pages_df(spark, pages):
    """``pages``: list of (page_id, fetched_epoch, [market dicts])."""
    rows = [{"page_id": pid, "fetched_at": ts(f), "cursor": None, "next_cursor": None,
             "landed_at": ts(f + 5), "data": data} for pid, f, data in pages]
    return spark.createDataFrame(rows, MARKET_PAGES)


def book(token, run, bids=(), asks=(), book_ms=None, market="m", asset=None, landed=None,
         status=200, hash_="h"):
    def levels(side):
        return [{"price": p, "size": s, "timestamp": t} for p, s, *rest in side
                for t in [rest[0] if rest else None]]
    return {"token_id": token, "retrieve_time": run, "status": status, "market": market,
            "asset_id": asset or token, "timestamp": str(book_ms if book_ms is not None else run * 1000),
            "hash": hash_, "bids": levels(bids), "asks": levels(asks),
            "landed_at": ts(landed if landed is not None else run + 60)}


def books_df(spark, books):
    return spark.createDataFrame(books, BOOK_SNAPSHOTS)

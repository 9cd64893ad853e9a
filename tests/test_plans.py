"""Physical-plan properties: no Python evaluation, top-k without a global sort, pruned
catalogue scans and filters pushed into the book scan."""

from __future__ import annotations

import pytest

from marketlens.plans import common as C
from marketlens.plans import  reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_gainers", "top_losers", "top_absolute_movers",
                                  "widest_spreads", "token_liquidity_rank", "approx_busiest_tokens"])
def test_top_k_is_a_partial_top_k(spark, sf001, name):
    assert "TakeOrderedAndProject" in plan_text(getattr(reports, name)(spark, sf001))


def test_catalogue_scan_reads_only_used_fields(spark, sf001):
    text = plan_text(C.price_tracker(spark, sf001))
    schema = [line for line in text.split("\n") if "market_pages" in line and "ReadSchema" in line]
    assert schema and all("description" not in s and "icon" not in s for s in schema)


def test_successful_responses_filter_reaches_the_scan(spark, sf001):
    text = plan_text(C.books(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)" in text


def test_newest_run_filter_reaches_the_scan(spark, sf001):
    plan = C.price_tracker(spark, sf001, runs=1)._jdf.queryExecution().executedPlan().toString()
    assert any("book_snapshots" in line and "retrieve_time" in line.split("DataFilters")[1].split("Format")[0]
               and ">=" in line for line in plan.split("\n") if "DataFilters" in line)

"""Jobs without expected-answer SQL, checked against brute force, exact round trips or stated
bounds on the landing tables and on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from marketlens.plans import common as C
from marketlens.plans import ingest, quality, reports, tables
from marketlens.sources import csv_stage
from tests.compare import norm


def test_csv_stage_round_trip(spark, scratch):
    # Made-up texts with the characters a CSV stage must preserve.
    texts = ["plain", "comma, inside", 'quote " inside', "new\nline", "  padded  ", "São Lírio", "\\N", "\\\\N", "\\N\n",
             "", None, "12345678901234567890123456789012345678901234567890123456789012345678901234567"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, text string")
    csv_stage.write_csv_stage(df, f"{scratch}/stage")
    back = csv_stage.read_csv_stage(spark, f"{scratch}/stage")
    assert dict(back.schema.simpleString() and [("id", "string"), ("text", "string")]) == \
        {f.name: f.dataType.simpleString() for f in back.schema.fields}
    got = {int(r["id"]): r["text"] for r in back.collect()}
    assert got == dict(enumerate(texts))


def test_csv_stage_job_reads_back_every_row(spark, sf001):
    back = ingest.csv_stage_roundtrip(spark, sf001)
    flat = ingest.flatten_markets(spark, sf001)
    assert back.count() == flat.count()
    assert all(f.dataType.simpleString() == "string" for f in back.schema.fields)


def test_discover_market_columns_brute_force(spark, odd):
    table = pq.read_table(f"{odd}/market_pages.parquet").to_pylist()
    names = set()
    for page in table:
        for entry in page["data"] or []:
            names |= {k for k, v in entry.items() if v is not None}
            for tok in entry["tokens"] or []:
                names |= {f"token_{k}" for k, v in tok.items() if v is not None}
    got = [r[0] for r in ingest.discover_market_columns(spark, odd).collect()]
    assert got == sorted(names)


def test_market_history_brute_force(spark, odd):
    table = pq.read_table(f"{odd}/market_pages.parquet").to_pylist()
    entries = []
    for page in table:
        for pos, e in enumerate(page["data"] or [], start=1):
            winner = next((t["outcome"] for t in (e["tokens"] or []) if t["winner"]), None)
            state = (e["question"], e["end_date_iso"], e["accepting_orders"], e["active"],
                     e["closed"], e["archived"], winner)
            entries.append((e["question_id"], page["fetched_at"], page["page_id"], pos, state))
    by_q = defaultdict(list)
    for q, f, p, pos, s in sorted(entries, key=lambda x: (str(x[0]), x[1], x[2], x[3])):
        by_q[q].append((f, s))
    want = set()
    for q, rows in by_q.items():
        versions = []
        for f, s in rows:
            if not versions or versions[-1][1] != s:
                versions.append((f, s))
        for i, (f, s) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            want.add(norm((q, i + 1, f, nxt) + s))
    got = {norm(tuple(r)) for r in quality.market_history(spark, odd).collect()}
    assert got == want


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r["day"]: r["n"] for r in C.books(spark, sf001).groupBy(
        F.to_date(F.timestamp_seconds("retrieve_time")).alias("day")).agg(
        F.countDistinct("token_id").alias("n")).collect()}
    for r in reports.approx_distinct_tokens_daily(spark, sf001).collect():
        assert abs(r["distinct_tokens"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_approx_quantiles_within_rank_error(spark, sf001):
    spreads = defaultdict(list)
    for r in C.price_tracker(spark, sf001).where("market_spread is not null").collect():
        spreads[r["retrieve_time"]].append(r["market_spread"])
    for r in reports.approx_spread_quantiles(spark, sf001).collect():
        vals = sorted(spreads[r["retrieve_time"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_depth_near_touch_brute_force(spark, sf001):
    levels = tables.latest_snapshot_levels(spark, sf001).collect()
    best = defaultdict(lambda: {"bid": None, "ask": None})
    for r in levels:
        b = best[(r["question_id"], r["token_id"])]
        if r["side"] == "bid":
            b["bid"] = r["price"] if b["bid"] is None else max(b["bid"], r["price"])
        else:
            b["ask"] = r["price"] if b["ask"] is None else min(b["ask"], r["price"])
    depth = defaultdict(lambda: [None, None])
    for r in levels:
        k = (r["question_id"], r["token_id"])
        if r["side"] == "bid" and r["price"] >= best[k]["bid"] - 0.05 - 1e-9:
            depth[k][0] = (depth[k][0] or 0) + r["shares"]
        if r["side"] == "ask" and r["price"] <= best[k]["ask"] + 0.05 + 1e-9:
            depth[k][1] = (depth[k][1] or 0) + r["shares"]
    want = {norm((q, t, b["bid"], b["ask"], depth[(q, t)][0], depth[(q, t)][1]))
            for (q, t), b in best.items()}
    got = {norm(tuple(r)) for r in reports.depth_near_touch(spark, sf001).collect()}
    assert got == want


def test_daily_refresh_counts_and_rerun(spark, sf001):
    first = {r["table"]: r["row_count"] for r in tables.daily_refresh(spark, sf001).collect()}
    assert first["markets"] == first["markets_raw"] == C.markets(spark, sf001).count()
    assert first["books"] == first["books_raw"] == C.books(spark, sf001).count()
    assert first["spot"] == first["spot_raw"] == C.spot(spark, sf001).count()
    assert first["order_levels"] == C.order_levels(spark, sf001).count()
    assert first["price_tracker"] == C.price_tracker(spark, sf001).count()
    assert first["arbitrage"] == C.arbitrage(spark, sf001).count()
    store = C.warehouse(spark, sf001)
    before = {t: sorted(map(str, store.read(t).collect())) for t in ("markets", "books", "arbitrage")}
    second = {r["table"]: r["row_count"] for r in tables.daily_refresh(spark, sf001).collect()}
    assert second == first
    assert before == {t: sorted(map(str, store.read(t).collect())) for t in before}


def test_winner_model_beats_majority_class_on_held_out_markets(spark):
    from marketlens.operators import classifier as cl
    from marketlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    landing = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    quotes = C.quotes(spark, landing)
    labels = cl.resolved_labels(C.entries(spark, landing))
    data = (cl.token_features(quotes, F.col("retrieve_time") < F.col("market_end_date"))
            .join(labels, ["question_id", "token_id"]).dropna(subset=cl.FEATURES).checkpoint())
    held_out = F.abs(F.xxhash64("question_id")) % 5 == 0
    model = cl.fit_winner_model(data.where(~held_out))
    r = cl.score_tokens(model, data.where(held_out)).select(
        F.avg(((F.col("win_probability") > 0.5).cast("double") == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("rate")).first()
    assert r["acc"] > max(r["rate"], 1 - r["rate"])


def test_winner_classifier_scores_open_tokens(spark, sf001):
    out = reports.winner_classifier(spark, sf001).collect()
    assert all(0.0 <= r["win_probability"] <= 1.0 for r in out)

"""Expected-answer SQL (DuckDB dialect) stating what the jobs return, used by the tests.

Each ``<job>.sql`` file beside this module computes one job's answer over the
landing tables registered as views ``market_pages``, ``book_snapshots`` and
``spot_depth``.  ``_common.sql`` holds the shared steps (catalogue entries,
typed markets, books, order levels, price tracker, arbitrage, spot) as common
table expressions that every query may use.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8").strip()


def oracle_queries() -> dict[str, str]:
    """Job name -> self-contained SQL text for every job with an expected-answer query."""
    common = _text("_common.sql")
    out = {}
    for item in resources.files(__name__).iterdir():
        if not item.name.endswith(".sql") or item.name.startswith("_"):
            continue
        body = item.read_text(encoding="utf-8").strip()
        if body[:5].upper() == "WITH ":
            sql = f"WITH {common},\n{body[5:]}"
        else:
            sql = f"WITH {common}\n{body}"
        out[item.name[:-4]] = sql
    return dict(sorted(out.items()))

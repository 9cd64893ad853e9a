"""marketlens: prediction-market order-book analytics on Spark.

The package turns landed snapshots of a market catalogue, per-outcome order
books and an exchange spot book into typed tables kept current by keyed
upserts, and computes best quotes, spreads, depth, arbitrage, movers,
closing markets and a Bitcoin sentiment score from them.

Layout:

* ``sources``   - landing-table readers, CSV staging and the versioned table store.
* ``functions`` - column expressions (time parsing, decimal text, targets, labels).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - end-to-end jobs taking ``(spark, landing_dir)``.
* ``streaming`` - incremental ingestion with Structured Streaming.
"""

AS_OF_DEFAULT = 1796040000
"""Report time used by the stock jobs: 2026-11-30 12:00:00 UTC, epoch seconds."""

WATCHED_TAGS = ("sports", "bitcoin", "crypto")
"""Tags whose open markets get their books requested."""

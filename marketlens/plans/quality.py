"""Landing-quality, reconciliation and catalogue-history jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketlens import WATCHED_TAGS
from marketlens.operators import audits as au
from marketlens.operators import books as bk
from marketlens.operators import history as hi
from marketlens.operators import reconcile as rc
from marketlens.plans import common as C
from marketlens.plans import ingest
from marketlens.schemas import LANDING
from marketlens.sources.landing import read_as_landed


def landing_lag(spark: SparkSession, landing_dir: str) -> DataFrame:
    return au.landing_lag(C.pages(spark, landing_dir), C.snapshots(spark, landing_dir),
                          C.depth(spark, landing_dir))


def duplicate_landings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact repeats among the landed rows, compared over all columns that the files carry."""
    return au.duplicate_landings({name: read_as_landed(spark, landing_dir, name) for name in LANDING})


def market_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    return hi.market_history(C.entries(spark, landing_dir))


def catalogue_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return hi.catalogue_changes(C.pages(spark, landing_dir), C.entries(spark, landing_dir))


def books_as_listed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every stored book with the market text, status and end date shown at its time."""
    fields = ("question_id", "question", "tags", "end_date_iso", "accepting_orders", "closed", "tokens")
    return hi.books_as_listed(bk.book_time_series(C.books(spark, landing_dir)), C.entries(spark, landing_dir, fields))


def book_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per date, how many expected books arrived, failed or were never requested.

    The failed and missing tokens of each date go to the table ``book_gaps``, so that
    they can be requested again.
    """
    fields = ("end_date_iso", "accepting_orders", "tags", "tokens")
    expected = rc.expected_books(C.entries(spark, landing_dir, fields), WATCHED_TAGS)
    states = rc.request_states(expected, C.snapshots(spark, landing_dir))
    C.warehouse(spark, landing_dir).replace("book_gaps", states.where("state IN ('failed', 'missing')"), "run_date")
    return rc.book_coverage(states, C.pages(spark, landing_dir))


def reconcile_loads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What became of every landed record: stored, replaced by another one, or rejected and why.

    Rejected records go to the table ``quarantine``.  The three loads are brought up
    to date first, and the job fails if a table does not hold what the account says.
    """
    fates = {"markets": rc.market_fates(C.entries(spark, landing_dir)),
             "books": rc.book_fates(C.snapshots(spark, landing_dir)),
             "spot": rc.spot_fates(C.depth(spark, landing_dir))}
    store = C.warehouse(spark, landing_dir)
    # Each task of the union holds rejected records of one table only.
    store.replace("quarantine", reduce(DataFrame.unionByName, [rc.quarantined(f, name) for name, f in fates.items()]), "table",
                  grouped=True)
    counts = store.replace("load_fates", reduce(DataFrame.unionByName, [rc.fate_counts(f, name) for name, f in fates.items()]))
    stored = {r["table"]: r["records"] for r in counts.where("outcome = 'stored'").collect()}  # three rows at most
    loads = {"markets": ingest.load_markets, "books": ingest.load_books, "spot": ingest.load_spot}
    for name, load in loads.items():
        held = load(spark, landing_dir).count()
        if held != stored.get(name, 0):
            raise ValueError(f"table {name} holds {held} rows, but {stored.get(name, 0)} landed records count as stored")
    return counts

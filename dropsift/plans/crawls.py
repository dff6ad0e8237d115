"""Jobs that load captured listing pages into a store."""

from pyspark.sql import SparkSession

from dropsift.concurrency import run_in_parallel
from dropsift.functions.pages import PageLayout
from dropsift.operators import listings
from dropsift.operators.records import require_no_violations
from dropsift.plans.namespaces import DEV, get_namespace
from dropsift.schemas import LISTING_PAGES
from dropsift.sources.inputs import read_parquet
from dropsift.sources.page_files import scan_pages
from dropsift.sources.scratch import cached, materialize
from dropsift.sources.store import Store


def ingest_listings(
    spark: SparkSession,
    store: str,
    pages: str,
    *,
    namespace: str = "dev",
    strict: bool = False,
    layout: PageLayout = PageLayout(),
) -> Store:
    """Upsert the names from captured listing pages, accepting or rejecting each crawl as a whole.

    Crawls that fail validation are written to ``failed_crawls`` with the reasons or, if ``strict``, fail the job.
    """
    target = get_namespace(namespace)
    db = Store(spark, store)
    captures = read_parquet(spark, pages, LISTING_PAGES).select(
        "capture_id", "crawl_id", "html"
    )
    parsed = listings.parse_captures(captures, layout).drop("title", "rank_texts")
    with cached(parsed), db.transaction() as transaction:
        failed_crawls = transaction.replace(
            "failed_crawls", listings.failed_crawls(parsed)
        )
        if strict:
            require_no_violations(failed_crawls, "crawls that fail their checks")
        listed_domains = materialize(
            listings.extract_listed_domains(
                listings.exclude_crawls(parsed, failed_crawls)
            )
        )
        target.upsert_written(transaction, listed_domains)
    return db


def ingest_listings_quarantine(
    spark: SparkSession,
    store: str,
    pages: str,
    *,
    namespace: str = "dev",
    layout: PageLayout = PageLayout(),
) -> Store:
    """Upsert the names from captured listing pages, quarantining only the invalid pages and names.

    Quarantined records are written to ``set_aside_captures`` and ``set_aside_names``.
    """
    target = get_namespace(namespace)
    db = Store(spark, store)
    parsed = listings.parse_captures(
        read_parquet(spark, pages, LISTING_PAGES), layout
    ).drop("title", "rank_texts")
    with cached(parsed), db.transaction() as transaction:
        valid_captures = listings.filter_valid_captures(parsed)
        run_in_parallel(
            spark,
            lambda: target.upsert(
                transaction, listings.extract_listed_domains(valid_captures)
            ),
            lambda: transaction.replace(
                "set_aside_captures", listings.set_aside_captures(parsed)
            ),
            lambda: transaction.replace(
                "set_aside_names", listings.set_aside_names(valid_captures)
            ),
        )
    return db


def extract_domain_links(
    spark: SparkSession, store: str, pages: str, *, layout: PageLayout = PageLayout()
) -> Store:
    """Write all captured names to ``domain_links`` without validation, and report ``captures_without_listing``."""
    db = Store(spark, store)
    parsed = listings.parse_captures(
        read_parquet(spark, pages, LISTING_PAGES), layout
    ).drop("title", "rank_texts")
    with cached(parsed), db.transaction() as transaction:
        transaction.replace_all(
            {
                "domain_links": listings.domain_links(parsed),
                "captures_without_listing": listings.captures_without_listing(parsed),
            }
        )
    return db


def backfill_listing_ranks(
    spark: SparkSession, store: str, pages: str, *, layout: PageLayout = PageLayout()
) -> Store:
    """Backfill missing ranks of stored domains from listing pages, and record the updates in ``backfilled_ranks``."""
    db = Store.open(spark, store)
    parsed = listings.parse_captures(read_parquet(spark, pages, LISTING_PAGES), layout)
    with db.transaction() as transaction:
        ranks = transaction.replace(
            "backfilled_ranks",
            listings.find_rank_backfills(parsed, transaction.read(DEV.table)),
        )
        DEV.update(transaction, ranks.select("name", "page_rank"))
    return db


def scan_page_files(spark: SparkSession, folder: str, pages: str) -> None:
    """Convert a directory of saved HTML files into a new Parquet table of captures, which the other jobs read."""
    scan_pages(spark, folder).hint("rebalance").write.parquet(pages, compression="zstd")

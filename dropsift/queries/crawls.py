"""Queries on captured listing pages."""

from pyspark.sql import DataFrame, SparkSession

from dropsift.operators import listings
from dropsift.plans import crawls
from dropsift.plans.namespaces import DEV, PROD
from dropsift.queries.common import (
    NAME_ID_SQL,
    create_scratch_store,
    build_upsert_sql,
    with_string_id,
)
from dropsift.sources.inputs import read_table, table_path

# SQL has no HTML parser. These regexes target the listing site's markup and do not handle arbitrary HTML.
_PAGES = r"""
WITH captures AS (
    SELECT DISTINCT * EXCLUDE (html), html IS NOT NULL AS has_html,
           regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'g') AS page
    FROM listing_pages),
table_pieces AS (
    SELECT capture_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
    FROM (SELECT capture_id, string_split(regexp_replace(
              regexp_extract(page, '(?s)id="tileTableTILE_NS11_wrapper".*?((?i)<table.*)', 1),
              '(?i)(</?table)', chr(1) || '\1', 'g'), chr(1))[2:] AS pieces FROM captures)),
nested_pieces AS (
    SELECT *, sum(if(piece LIKE '</%', -1, 1)) OVER (PARTITION BY capture_id ORDER BY piece_no) AS depth
    FROM table_pieces),
listing_tables AS (
    SELECT capture_id, string_agg(piece, '' ORDER BY piece_no) AS listing
    FROM (FROM nested_pieces QUALIFY min(depth) OVER (PARTITION BY capture_id ORDER BY piece_no) > 0)
    GROUP BY capture_id),
pages AS (
    SELECT * EXCLUDE (page, listing),
           CASE WHEN contains(page, 'id="exp-title-text-TILE_NS11"') THEN trim(regexp_replace(regexp_replace(
               regexp_extract(page, '(?s)id="exp-title-text-TILE_NS11">(.*?)</h2>', 1),
               '<[^>]*>', '', 'g'), '&gt;|&#62;', '>', 'g'), E' \t\n') END AS title,
           title IS NOT DISTINCT FROM 'Dropped Domains (PageRank > 0)' AS title_ok,
           list_max([item::BIGINT FOR item IN regexp_extract_all(
               regexp_extract(page, '(?s)id="tileTableTILE_NS11_paginate">(<ul.*?</ul>)', 1), '>\+?([0-9]+)<', 1)
               IF item::BIGINT <= 65535])::INT AS pager_max,
           string_split(regexp_replace(listing,
               '(?i)<\w+(\s[^<]*?)?\sclass=(exp-domain-link|["'']([^"'']*\s)?exp-domain-link(\s[^"'']*)?["''])'
               || '(\s[^<>]*)?>', chr(1), 'g'), chr(1))[2:] AS after_links
    FROM captures LEFT JOIN listing_tables USING (capture_id)),
links AS (
    SELECT * EXCLUDE (after_link), regexp_extract(after_link, '(?is)^(.*?)</(a|span)>', 1) AS name,
           trim(regexp_replace(regexp_extract(after_link, '(?is)<td>(.*?)</?t[dr]>', 1), '<[^>]*>', '', 'g'),
                E' \t\n') AS rank_text
    FROM (SELECT * EXCLUDE (after_links), unnest(after_links) AS after_link,
                 generate_subscripts(after_links, 1)::INT AS pos FROM pages)),
crawls AS (
    SELECT *, title_ok AND pager_ok AND tables_ok AND names_ok AS accepted
    FROM (SELECT crawl_id, arg_min(title_ok, capture_id) AS title_ok,
                 arg_min(pager_max IS NOT NULL, capture_id) AS pager_ok,
                 bool_and(after_links IS NOT NULL) AS tables_ok,
                 crawl_id NOT IN (SELECT crawl_id FROM links WHERE contains(name, ' ')) AS names_ok
          FROM pages GROUP BY crawl_id))
"""

_LISTED_ROW = f"""{NAME_ID_SQL} AS id, name, true AS available, NULL::BOOLEAN AS valid,
    NULL::DECIMAL(18, 3) AS page_rank, NULL::BOOLEAN AS censored"""

_FROM_ACCEPTED_CRAWLS = f"""({_PAGES}
    SELECT DISTINCT {_LISTED_ROW} FROM links JOIN crawls USING (crawl_id) WHERE accepted)"""
FROM_USABLE_PAGES = f"({_PAGES} SELECT DISTINCT {_LISTED_ROW} FROM links WHERE title_ok AND NOT contains(name, ' '))"


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.parse_captures(read_table(spark, data_dir, "listing_pages"))


INGEST_LISTINGS_SQL = f"FROM {build_upsert_sql('dev_domains', _FROM_ACCEPTED_CRAWLS)}"


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dev table after ingesting all crawls that pass validation."""
    store = crawls.ingest_listings(
        spark,
        create_scratch_store(spark, data_dir, DEV),
        table_path(data_dir, "listing_pages"),
    )
    return with_string_id(store.read(DEV.table))


INGEST_LISTINGS_PROD_SQL = f"SELECT id, name, valid, page_rank FROM {build_upsert_sql('prod_domains', _FROM_ACCEPTED_CRAWLS)}"


def ingest_listings_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production table after ingesting all crawls that pass validation."""
    store_path = create_scratch_store(spark, data_dir, PROD)
    pages_path = table_path(data_dir, "listing_pages")
    return crawls.ingest_listings(spark, store_path, pages_path, namespace="prod").read(
        PROD.table
    )


INGEST_LISTINGS_QUARANTINE_SQL = f"FROM {FROM_USABLE_PAGES}"


def ingest_listings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new dev table loaded page by page, with invalid pages and names quarantined."""
    store_path = create_scratch_store(spark, data_dir)
    pages_path = table_path(data_dir, "listing_pages")
    return with_string_id(
        crawls.ingest_listings_quarantine(spark, store_path, pages_path).read(DEV.table)
    )


EXTRACT_DOMAIN_LINKS_SQL = f"{_PAGES} SELECT capture_id, pos, name FROM links"


def extract_domain_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the domain names from each capture, with their positions on the page."""
    store_path = create_scratch_store(spark, data_dir)
    pages_path = table_path(data_dir, "listing_pages")
    return crawls.extract_domain_links(spark, store_path, pages_path).read(
        "domain_links"
    )


EXTRACT_PAGE_PARTS_SQL = f"""{_PAGES}
SELECT capture_id, title, title_ok, pager_max, len(after_links)::INT AS name_count FROM pages"""


def extract_page_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each capture's title, maximum page number and name count."""
    return listings.summarize_captures(_parsed(spark, data_dir))


CHECK_TITLE_SQL = (
    f"{_PAGES} SELECT capture_id, crawl_id, title FROM pages WHERE NOT title_ok"
)


def check_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captures that do not match the expected listing title, with their actual titles."""
    return listings.find_title_mismatches(_parsed(spark, data_dir))


CONCAT_LISTINGS_SQL = f"""{_PAGES}
SELECT crawl_id, row_number() OVER (PARTITION BY crawl_id ORDER BY capture_id, pos) AS seq, capture_id, page_no, name
FROM links"""


def concat_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all names in each crawl, sequenced by capture and position, including duplicates."""
    return listings.concat_listings(_parsed(spark, data_dir))


LAST_PAGE_SQL = f"""{_PAGES}
SELECT crawl_id, max(pager_max) AS last_page, count(*) - count(pager_max) AS bad_captures
FROM pages GROUP BY crawl_id"""


def last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's last page number, based on its pagination controls."""
    return listings.get_last_page(_parsed(spark, data_dir))


CHECK_CRAWLS_SQL = f"{_PAGES} FROM crawls"


def check_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each crawl passes validation, with the result of each check."""
    return listings.check_crawls(_parsed(spark, data_dir))


CRAWL_COMPLETENESS_SQL = f"""{_PAGES},
seen AS (
    SELECT crawl_id, max(pager_max) AS last_page, coalesce(list(page_no) FILTER (has_html), []) AS numbers
    FROM pages GROUP BY crawl_id)
SELECT crawl_id, last_page, len(list_distinct(numbers)) AS captured_pages,
       len([n FOR n IN list_distinct(numbers) IF len([m FOR m IN numbers IF m = n]) > 1]) AS repeated_pages,
       len(missing) AS missing_pages, missing[1]::INT AS first_missing
FROM (SELECT *, [n FOR n IN generate_series(1, last_page) IF NOT list_contains(numbers, n)] AS missing FROM seen)"""


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the captured, duplicate and missing pages in each crawl."""
    return listings.crawl_completeness(_parsed(spark, data_dir))


LISTING_HISTORY_SQL = f"""{_PAGES}
SELECT name, min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(DISTINCT crawl_id) AS crawls,
       count(*) AS sightings, name IN (SELECT name FROM dev_domains) AS is_stored
FROM links GROUP BY name"""


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and how often each name was listed, and whether it exists in the dev table."""
    return listings.listing_history(
        _parsed(spark, data_dir), read_table(spark, data_dir, "dev_domains")
    )


BACKFILL_LISTING_RANKS_SQL = rf"""{_PAGES}
SELECT name, rank_text::DECIMAL(18, 3) AS page_rank, capture_id
FROM links
WHERE regexp_full_match(rank_text, '[0-9]{{1,15}}(\.[0-9]{{1,3}})?')
  AND name IN (SELECT name FROM dev_domains WHERE dev_domains.page_rank IS NULL)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY captured_at DESC, capture_id DESC, pos DESC) = 1"""


def backfill_listing_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks backfilled from listing pages for stored domains with a null rank."""
    store_path = create_scratch_store(spark, data_dir, DEV)
    pages_path = table_path(data_dir, "listing_pages")
    return crawls.backfill_listing_ranks(spark, store_path, pages_path).read(
        "backfilled_ranks"
    )

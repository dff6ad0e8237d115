"""Extract domain names from captured listing pages and validate crawls.

``parse_captures`` parses each page once, in the task that scans it, so HTML is never shuffled. The other functions
operate on its much smaller output.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from dropsift.functions.numbers import MAX_PAGE_NUMBER, page_number, parse_rank
from dropsift.functions.pages import PageLayout, PageParts, parse_page
from dropsift.functions.regular_pages import RegexPageParser
from dropsift.operators.merge import get_latest_per_key
from dropsift.operators.planning import repartition_small_scan
from dropsift.operators.records import make_domains, name_rejection_reason
from dropsift.operators.skew import lookup_join, with_running_values
from dropsift.sources.scratch import materialize

_PARTS_TYPE = StructType(
    [
        StructField(
            field, StringType() if field == "title" else ArrayType(StringType())
        )
        for field in PageParts._fields
    ]
)

# Maps each crawl check to the reason reported when it fails.
_CRAWL_FAILURES = {
    "title_ok": "wrong_title",
    "pager_ok": "no_page_number",
    "tables_ok": "no_listing_table",
    "names_ok": "space_in_name",
}


def parse_captures(captures: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Replace ``html`` with ``has_html``, ``title``, ``title_ok``, ``pager_max``, ``names`` and ``rank_texts``.

    ``names`` is null for a page without the listing table. Only pages that the regex parser cannot handle fall
    back to the Python UDF.
    """
    regex_parser = RegexPageParser(layout)
    outline = F.col("_outline")
    passthrough_columns = captures.drop("html").columns

    @F.arrow_udf(_PARTS_TYPE)
    def parse_pages_udf(pages: pa.Array) -> pa.Array:
        parts = [
            None if html is None else tuple(parse_page(html, layout))
            for html in pages.to_pylist()
        ]
        return pa.array(parts, to_arrow_type(_PARTS_TYPE))

    with_outline = repartition_small_scan(captures).withColumn(
        "_outline", regex_parser.outline(F.col("html"))
    )
    regex_parsed = with_outline.select(
        *passthrough_columns,
        F.isnotnull("html").alias("has_html"),
        F.when(~regex_parser.is_regular(outline), F.col("html")).alias("_irregular"),
        *(
            F.when(regex_parser.is_regular(outline), part).alias(name)
            for name, part in regex_parser.parts(outline).items()
        ),
    )
    # Mark the UDF nondeterministic so filter pushdown cannot duplicate the call or the upstream parsing.
    with_fallback = regex_parsed.withColumn(
        "_irregular", parse_pages_udf.asNondeterministic()("_irregular")
    )
    parsed = with_fallback.withColumns(
        {field: F.coalesce(field, f"_irregular.{field}") for field in _PARTS_TYPE.names}
    )
    return parsed.withColumns(
        {
            "title_ok": F.col("title").eqNullSafe(layout.expected_title),
            "pager_max": F.array_max(F.transform("pager_items", page_number)),
        }
    ).drop("_irregular", "pager_items")


def summarize_captures(parsed: DataFrame) -> DataFrame:
    """Return each capture's title, highest page number and name count."""
    name_count = F.array_size("names").alias("name_count")
    return parsed.select(
        "capture_id", "title", "title_ok", "pager_max", name_count
    ).distinct()


def find_title_mismatches(parsed: DataFrame) -> DataFrame:
    """Return the captures that lack the expected title, along with their actual title."""
    return (
        parsed.filter(~F.col("title_ok"))
        .select("capture_id", "crawl_id", "title")
        .distinct()
    )


def domain_links(parsed: DataFrame) -> DataFrame:
    """Return one row per name in each capture, with its 1-based position on the page."""
    links = _deduplicate_listings(parsed).select(
        "capture_id", F.posexplode("names").alias("index", "name")
    )
    return links.select("capture_id", (F.col("index") + 1).alias("pos"), "name")


def captures_without_listing(parsed: DataFrame) -> DataFrame:
    """Return the captures that produced no names because the listing table is missing."""
    return set_aside_captures(parsed.filter(F.isnull("names")))


def concat_listings(parsed: DataFrame) -> DataFrame:
    """Return all names in each crawl, including duplicates, numbered by ``seq`` in capture and position order."""
    captures = materialize(_deduplicate_listings(parsed, "crawl_id", "page_no"))
    with_offsets = with_running_values(
        captures,
        ["crawl_id"],
        ["capture_id"],
        totals={"earlier": F.array_size("names")},
    )
    links = with_offsets.select("*", F.posexplode("names").alias("index", "name"))
    seq = F.col("earlier") + F.col("index") + 1
    return links.select("crawl_id", seq.alias("seq"), "capture_id", "page_no", "name")


def get_last_page(parsed: DataFrame) -> DataFrame:
    """Return each crawl's highest page number and its count of captures without a page number."""
    return parsed.groupBy("crawl_id").agg(
        F.max("pager_max").alias("last_page"),
        F.count_distinct(F.when(F.isnull("pager_max"), F.col("capture_id"))).alias(
            "bad_captures"
        ),
    )


def check_crawls(parsed: DataFrame) -> DataFrame:
    """Return the results of four checks and an overall ``accepted`` flag for each crawl.

    The first capture must have the expected title and a page number. Every capture must have the listing table,
    and no name may contain a space.
    """
    checks = (
        parsed.withColumn("has_bad_name", F.exists("names", _is_invalid_name))
        .groupBy("crawl_id")
        .agg(
            F.min_by("title_ok", "capture_id").alias("title_ok"),
            F.min_by(F.isnotnull("pager_max"), "capture_id").alias("pager_ok"),
            F.bool_and(F.isnotnull("names")).alias("tables_ok"),
            (F.count_if("has_bad_name") == 0).alias("names_ok"),
        )
    )
    return checks.withColumn("accepted", F.least(*_CRAWL_FAILURES))


def failed_crawls(parsed: DataFrame) -> DataFrame:
    """Return the crawls that fail validation, each with all its failure ``reasons``."""
    reasons = F.concat_ws(
        ", ",
        *(F.when(~F.col(check), reason) for check, reason in _CRAWL_FAILURES.items()),
    )
    return (
        check_crawls(parsed)
        .filter(~F.col("accepted"))
        .select("crawl_id", reasons.alias("reasons"))
    )


def exclude_crawls(parsed: DataFrame, crawls: DataFrame) -> DataFrame:
    """Drop the captures that belong to any of the given crawls."""
    return lookup_join(parsed, crawls.select("crawl_id"), ["crawl_id"], "left_anti")


def set_aside_captures(parsed: DataFrame) -> DataFrame:
    """Return the captures that a page-by-page load rejects, with the ``reason``."""
    with_reason = parsed.select(
        "capture_id", "crawl_id", "page_no", _capture_rejection_reason().alias("reason")
    )
    return with_reason.dropna(subset="reason").distinct()


def filter_valid_captures(parsed: DataFrame) -> DataFrame:
    """Keep the captures that a page-by-page load accepts: those with the listing table and the expected title."""
    return parsed.filter(_capture_rejection_reason().isNull())


def set_aside_names(parsed: DataFrame) -> DataFrame:
    """Return the names that fail validation, each with its ``capture_id``."""
    return parsed.select(
        "capture_id", F.explode(F.filter("names", _is_invalid_name)).alias("name")
    ).distinct()


def extract_listed_domains(parsed: DataFrame) -> DataFrame:
    """Build a dev row for each distinct accepted name. Listed names are available; other flags and rank are null."""
    names = (
        parsed.select(F.explode("names").alias("name"))
        .filter(~_is_invalid_name(F.col("name")))
        .distinct()
    )
    return make_domains(names.withColumn("available", F.lit(True)))


def crawl_completeness(parsed: DataFrame) -> DataFrame:
    """Return each crawl's counts of captured, repeated and missing pages, and its first missing page."""
    html_capture_id = F.when(F.col("has_html"), F.col("capture_id"))
    pages = parsed.groupBy("crawl_id", "page_no").agg(
        F.max("pager_max").alias("pager_max"),
        F.bool_or("has_html").alias("captured"),
        (F.min(html_capture_id) < F.max(html_capture_id)).alias("repeated"),
    )

    # Group uncaptured and out-of-range pages into slot 0, which caps each window partition at 65,536 rows.
    slot = F.when(
        F.col("captured") & F.col("page_no").between(1, MAX_PAGE_NUMBER),
        F.col("page_no"),
    ).otherwise(0)
    slots = pages.groupBy("crawl_id", slot.alias("slot")).agg(
        F.max("pager_max").alias("pager_max"),
        F.count_if("captured").alias("captured"),
        F.count_if("repeated").alias("repeated"),
    )
    slot = F.col("slot")
    last_page = F.col("last_page")
    running_window = Window.partitionBy("crawl_id").orderBy("slot")
    crawl_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_running_count = slots.withColumns(
        {
            "last_page": F.max("pager_max").over(crawl_window),
            "so_far": F.count_if(slot > 0).over(running_window),
        }
    )
    first_gap = F.zeroifnull(F.max(F.when(slot == F.col("so_far"), slot))) + 1
    return with_running_count.groupBy("crawl_id", "last_page").agg(
        F.sum("captured").alias("captured_pages"),
        F.sum("repeated").alias("repeated_pages"),
        (last_page - F.count_if(slot.between(1, last_page))).alias("missing_pages"),
        F.when(first_gap <= last_page, first_gap).alias("first_missing"),
    )


def listing_history(parsed: DataFrame, domains: DataFrame) -> DataFrame:
    """Summarize when and how often each name was listed, and whether it exists in ``domains``."""
    sightings = _deduplicate_listings(parsed, "crawl_id", "captured_at").withColumn(
        "name", F.explode("names")
    )
    # Range partitioning co-locates a name's rows for partial aggregation while still splitting a hot key by crawl.
    # Hot keys compress so well that AQE would coalesce their partitions, so set the partition count explicitly.
    num_partitions = int(parsed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = sightings.repartitionByRange(num_partitions, "name", "crawl_id")
    is_first_in_crawl = (
        F.row_number().over(
            Window.partitionBy("name", "crawl_id").orderBy("captured_at")
        )
        == 1
    )
    with_new_crawl = partitioned.withColumn(
        "new_crawl", F.when(is_first_in_crawl, F.col("crawl_id"))
    )
    history = with_new_crawl.groupBy("name").agg(
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
        F.count("new_crawl").alias("crawls"),
        F.count("*").alias("sightings"),
    )
    stored = domains.select("name", F.lit(True).alias("is_stored"))
    return history.join(stored, "name", "left").fillna(False, "is_stored")


def find_rank_backfills(parsed: DataFrame, domains: DataFrame) -> DataFrame:
    """Return the latest parseable listed rank and its ``capture_id`` for each stored name with a null rank."""
    links = parsed.select(
        "captured_at",
        "capture_id",
        F.posexplode(F.arrays_zip("names", "rank_texts")).alias("index", "link"),
    )
    listed_ranks = links.withColumns(
        {"name": F.col("link.names"), "page_rank": parse_rank(F.col("link.rank_texts"))}
    )
    valid_ranks = listed_ranks.drop("link").dropna(subset="page_rank")
    latest_ranks = get_latest_per_key(
        valid_ranks, ["name"], ["captured_at", "capture_id", "index"]
    )
    unranked = domains.filter(F.isnull("page_rank"))
    return latest_ranks.join(unranked, "name", "left_semi").select(
        "name", "page_rank", "capture_id"
    )


def _deduplicate_listings(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return the captures that list at least one name, deduplicating redelivered captures."""
    return (
        parsed.filter(F.array_size("names") > 0)
        .select("capture_id", "names", *columns)
        .distinct()
    )


def _is_invalid_name(name: Column) -> Column:
    return name_rejection_reason(name).isNotNull()


def _capture_rejection_reason() -> Column:
    return (
        F.when(~F.col("has_html"), "no_html")
        .when(F.isnull("names"), "no_listing_table")
        .when(~F.col("title_ok"), "wrong_title")
    )

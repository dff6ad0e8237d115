"""Explicit schemas for the stored tables and all inputs. The package never infers types from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID_TYPE = DecimalType(20, 0)
RANK_TYPE = DecimalType(18, 3)

# TLDs eligible for purchase, and the supported domain language codes.
TARGET_TLDS = (".com", ".net", ".org")
LANGUAGES = ("en", "se", "de", "fr", "es")

_BOOL = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _field_with_comment(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


def _plain(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DEV_DOMAINS = StructType(
    [
        _field_with_comment(
            "id",
            ID_TYPE,
            "First 64 bits of the MD5 of the name, unless the row came with its own id",
        ),
        _field_with_comment(
            "name", _TEXT, "The domain exactly as received; unique and free of spaces"
        ),
        _field_with_comment(
            "available", _BOOL, "Whether the name was free at its latest scan"
        ),
        _field_with_comment(
            "valid", _BOOL, "Whether the latest check found the name still free"
        ),
        _field_with_comment(
            "page_rank", RANK_TYPE, "Score that the listing site gave the name"
        ),
        _field_with_comment(
            "censored", _BOOL, "Whether the name holds a blocklist term"
        ),
    ]
)

PROD_DOMAINS = StructType(
    [
        _field_with_comment("id", _TEXT, "Identifier of the row, as text"),
        DEV_DOMAINS["name"],
        DEV_DOMAINS["valid"],
        DEV_DOMAINS["page_rank"],
    ]
)

SHORTLIST = _plain(name=_TEXT, page_rank=RANK_TYPE)

NAME_BLOOM_FILTER = _plain(word=_LONG, bits=_LONG, word_count=_LONG)

LISTING_PAGES = _plain(
    capture_id=_LONG, crawl_id=_LONG, page_no=_INT, captured_at=_TIME, html=_TEXT
)

DOMAIN_SCANS = _plain(
    scan_id=_LONG,
    batch_id=_LONG,
    feed=_TEXT,
    name=_TEXT,
    available=_BOOL,
    page_rank=_DOUBLE,
    dropped_on=_DATE,
    scanned_at=_TIME,
)

DOMAIN_EDITS = _plain(
    edit_id=_LONG,
    id=ID_TYPE,
    name=_TEXT,
    available=_BOOL,
    valid=_BOOL,
    page_rank=_DOUBLE,
    censored=_BOOL,
    edited_at=_TIME,
)

AVAILABILITY_CHECKS = _plain(
    check_id=_LONG,
    name=_TEXT,
    available=_BOOL,
    checked_at=_TIME,
    received_at=_TIME,
    provider=_TEXT,
    latency_ms=_INT,
    error_text=_TEXT,
)

IMPORT_LINES = _plain(line_id=_LONG, file_id=_LONG, file_format=_TEXT, line_text=_TEXT)

BLOCKLIST_LINES = _plain(line_no=_LONG, line_text=_TEXT)

DOMAIN_DETAILS = _plain(
    detail_id=_LONG,
    name=_TEXT,
    updated_at=_TIME,
    tld=_TEXT,
    domain_language=_TEXT,
    domain_status=_TEXT,
    status_reason=_TEXT,
    whois_birth=_INT,
    archive_years=_INT,
    backlink_count=_INT,
    traffic_rank=_INT,
    whois_country=_TEXT,
    whois_org=_TEXT,
    whois_email=_TEXT,
    whois_phone=_TEXT,
)

BACKLINKS = _plain(source_name=_TEXT, target_name=_TEXT, nofollow=_BOOL, seen_on=_DATE)

WORD_COUNTS = _plain(entry_id=_LONG, word=_TEXT, occurrences=_INT)

BY_TABLE = {
    "dev_domains": DEV_DOMAINS,
    "prod_domains": PROD_DOMAINS,
    "listing_pages": LISTING_PAGES,
    "domain_scans": DOMAIN_SCANS,
    "domain_edits": DOMAIN_EDITS,
    "availability_checks": AVAILABILITY_CHECKS,
    "import_lines": IMPORT_LINES,
    "blocklist_lines": BLOCKLIST_LINES,
    "domain_details": DOMAIN_DETAILS,
    "backlinks": BACKLINKS,
    "word_counts": WORD_COUNTS,
}

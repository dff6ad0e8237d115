"""Small synthetic input tables in which most values are extreme, tied, null or duplicated."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

from tests.builders import make_listing_page, save

_LABELS = ["", "a", "ab", "abc", "abcd", "Abc", "É🌿", "é🌿", "a b", 'a|"b\\', "NULL"]
_LABELS += ["www.a", "x-old", "cold", "yyy", "y" * 300]
NAMES = [
    label + suffix
    for label in _LABELS
    for suffix in ("", ".com", ".net", ".x.org", ".COM", ".com.", ".com\n")
]

_FLAGS = [True, True, False, None]
_INTS = [None, -1, 0, 7, 2**31 - 1, -(2**31)]
_PAGE_NUMBERS = [1, 2, 3, *_INTS[1:]]
_STORED_RANKS = [
    None,
    *map(Decimal, ["-1", "-0.001", "0", "0.001", "2.5", "2.5", "999999999999999.999"]),
]
_RANKS = [
    None,
    nan,
    inf,
    -inf,
    1e15,
    -0.0,
    5e-324,
    0.0005,
    -2.0005,
    2.5,
    2.5,
    999999999999999.9,
]
_DATES = [
    None,
    date.min,
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 3, 31),
    date(2024, 4, 1),
    date.max,
]

# The first timestamp falls in the daylight saving time gap in much of North America.
_TIMES = [
    datetime(2024, 3, 10, 2, 30) + timedelta(hours=hours, microseconds=microseconds)
    for hours in (0, 1, 21.5, 24, 48, -20_000)
    for microseconds in (0, 0, 1, -1)
]


def write_edge_case_tables(data_dir: Path, seed: int) -> Path:
    """Write all input tables to a data directory."""
    rng = random.Random(seed)
    skewed_names = NAMES + ["abc.com"] * 50

    def make_rows(count: int, id_column: str | None, **choices: list) -> list[dict]:
        ids = [-(2**63), 2**63 - 1, *rng.sample(range(-count, count), count)]
        return [
            {id_column: n}
            | {column: rng.choice(values) for column, values in choices.items()}
            for n in ids
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, 10) + [rng.choice(rows)] * (len(rows) // 2)

    def make_domain_rows(ids: list, **choices: list) -> list[dict]:
        rows = make_rows(80, None, valid=_FLAGS, page_rank=_STORED_RANKS, **choices)
        return [
            row | {"name": name, "id": domain_id}
            for row, name, domain_id in zip(rows, rng.sample(NAMES, 80), ids)
        ]

    def make_page() -> str:
        listed_names = rng.sample(NAMES, rng.choice([0, 1, 3]))
        ranks = rng.choices(
            ["0", " 1.25 ", "2,5", "", "<b>7</b>", "9" * 15, "9" * 16],
            k=len(listed_names),
        )
        return make_listing_page(
            listed_names,
            ranks=ranks,
            pager=rng.sample(["0", "3", "+4", "65535", "65536", "Next"], 2),
        )

    def make_import_line(file_format: str) -> dict:
        name = rng.choice(NAMES)
        rank = rng.choice([0, -0.0005, 2.5, 10**15])
        text = json.dumps(
            {
                "name": name,
                rng.choice(["page_rank", "valid", "other"]): rng.choice(
                    [rank, None, True]
                ),
            }
        )
        if file_format == "csv":
            text = '"{}",TRUE,,{},{}'.format(
                name.replace('"', '""'), rank, rng.choice(["", "false", "2", ","])
            )
        return {"file_format": file_format, "line_text": text}

    pages = [
        None,
        "",
        make_listing_page(None),
        make_listing_page(["z.com"], title="Other"),
        *(make_page() for _ in range(40)),
    ]
    domain_choices = {
        "name": [*skewed_names, None],
        "available": _FLAGS,
        "page_rank": _RANKS,
    }
    tables = {
        "dev_domains": make_domain_rows(
            [0, *range(2**64 - 80, 2**64)],
            available=_FLAGS,
            censored=[True, False, False, None],
        ),
        "prod_domains": make_domain_rows([None, "", "NULL", "0", str(2**64 - 1)] * 16),
        "listing_pages": add_duplicates(
            make_rows(
                70,
                "capture_id",
                crawl_id=range(-5, 25),
                page_no=_PAGE_NUMBERS,
                captured_at=_TIMES,
                html=pages,
            )
        ),
        "domain_scans": add_duplicates(
            make_rows(
                600,
                "scan_id",
                batch_id=range(300),
                feed=["", "all"],
                dropped_on=_DATES,
                scanned_at=_TIMES,
                **domain_choices,
            )
        ),
        "domain_edits": add_duplicates(
            make_rows(
                150,
                "edit_id",
                id=[None, 0, 2**64 - 1],
                valid=_FLAGS,
                censored=_FLAGS,
                **domain_choices,
            )
        ),
        "availability_checks": add_duplicates(
            make_rows(
                600,
                "check_id",
                name=skewed_names,
                available=_FLAGS,
                checked_at=_TIMES,
                received_at=_TIMES,
                provider=[None, "", "kite"],
                latency_ms=_INTS,
            )
        ),
        "import_lines": [
            make_import_line(file_format) for file_format in ("csv", "json") * 150
        ],
        "blocklist_lines": [
            {"line_text": text}
            for text in ["", " ", " OLD ", "old", "🌿", "|", "b\\", ".x", "com"]
        ],
        "domain_details": add_duplicates(
            make_rows(
                200,
                "detail_id",
                name=skewed_names,
                updated_at=_TIMES,
                tld=[None, "", ".com", "com"],
                domain_language=[None, "", "en", "se", "EN"],
                domain_status=[None, "", "active", "active"],
                status_reason=[None, "paid"],
                whois_email=[None, "", " ", "a@mail.example", "A@mail.example "],
                whois_phone=[None, "n/a", "+999 1"],
                **dict.fromkeys(
                    ["whois_birth", "archive_years", "backlink_count", "traffic_rank"],
                    _INTS,
                ),
            )
        ),
        "backlinks": add_duplicates(
            make_rows(
                300,
                None,
                source_name=skewed_names,
                target_name=[*skewed_names, None],
                nofollow=_FLAGS,
                seen_on=_DATES[1:],
            )
        ),
        "word_counts": make_rows(
            30, "entry_id", word=[None, " ", " AB ", *_LABELS], occurrences=_INTS
        ),
    }
    for table, table_rows in tables.items():
        save(data_dir, table, table_rows)
    return data_dir

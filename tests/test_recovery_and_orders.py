"""Tests for log replay into the dev table, the wide table migration and purchase orders."""

from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from dropsift.errors import MissingInputError
from dropsift.plans import backups, shortlists, upkeep
from dropsift.plans.namespaces import DEV, create_domains
from dropsift.sources.inputs import table_path
from tests.builders import at_hour, sort_rows, collect_rows, save
from tests.odd_tables import write_edge_case_tables

VALUE_COLUMNS = ("available", "valid", "page_rank", "censored")
LOG_ORDER_COLUMNS = {
    "domain_scans": ("scanned_at", "scan_id"),
    "domain_edits": ("edited_at", "edit_id"),
    "availability_checks": ("checked_at", "check_id"),
}


def replay_sequentially(data_dir, until) -> list[tuple]:
    def read_rows(table):
        return pq.read_table(table_path(data_dir, table)).to_pylist()

    state = {
        row["name"]: row | {"written_at": None} for row in read_rows("dev_domains")
    }
    logs = enumerate(LOG_ORDER_COLUMNS.items())
    events = [
        (row[time_column], log_index, row[id_column], row)
        for log_index, (log, (time_column, id_column)) in logs
        for row in read_rows(log)
    ]
    for event_time, log_index, _, row in sorted(events, key=lambda event: event[:3]):
        name, rank = row["name"], row.get("page_rank")
        if (until and event_time > until) or (log_index > 0 and name not in state):
            continue
        if log_index == 2 and row["available"] is not None:
            state[name] |= {"valid": row["available"], "written_at": event_time}
        elif (
            log_index < 2
            and name is not None
            and " " not in name
            and (rank is None or abs(rank) < 1e15)
        ):
            rank = (
                None
                if rank is None
                else Decimal(repr(rank)).quantize(Decimal("0.001"), ROUND_HALF_UP)
            )
            state[name] = {column: row.get(column) for column in VALUE_COLUMNS} | {
                "page_rank": rank,
                "written_at": event_time,
            }
    return sort_rows(
        (name, *map(row.get, VALUE_COLUMNS), row["written_at"])
        for name, row in state.items()
    )


@pytest.mark.parametrize(
    ("tables", "until"), [("sample", None), ("sample", at_hour(1000)), ("odd", None)]
)
def test_replay_matches_sequential_writes(
    spark, data_root, tmp_path, store_path, tables, until
):
    data_dir = (
        data_root / "sf0.01"
        if tables == "sample"
        else write_edge_case_tables(tmp_path, seed=4)
    )
    source_paths = (
        table_path(data_dir, table) for table in (DEV.table, *LOG_ORDER_COLUMNS)
    )
    store = backups.replay_store(spark, store_path, *source_paths, until=until)
    assert collect_rows(
        store.read(backups.REPLAYED_TABLE), "name", *VALUE_COLUMNS, "written_at"
    ) == replay_sequentially(data_dir, until)
    assert collect_rows(store.read(DEV.table)) == collect_rows(
        store.read(backups.REPLAYED_TABLE).drop("written_at")
    )
    assert (
        not store.read("refused_scans").isEmpty()
        and not store.read("refused_edits").isEmpty()
    )


def test_wide_table_uses_latest_valid_values(spark, tmp_path, store_path):
    snapshots = [
        {"domain_status": "held", "tld": ".com", "whois_birth": 1999},
        {"domain_status": "open", "whois_org": "Made Up Ltd"},
        {"domain_status": "held", "status_reason": "unpaid", "whois_birth": 0},
        {"tld": "com", "whois_birth": -1, "whois_org": ""},
        {"domain_status": "held"},
        {"status_reason": "without a status"},
    ]
    snapshots = [
        row | {"name": "é.com", "updated_at": at_hour(hour)}
        for hour, row in enumerate(snapshots)
    ]
    source_paths = save(tmp_path, "domain_details", snapshots), save(
        tmp_path, "domain_scans", [{"name": "é.com"}]
    )
    with pytest.raises(MissingInputError):
        upkeep.migrate_wide_domains(spark, store_path, *source_paths)
    create_domains(
        spark,
        store_path,
        adopt=save(tmp_path, "dev_domains", [{"name": "é.com"}, {"name": "b"}]),
    )
    for _ in range(2):
        store_snapshot = upkeep.migrate_wide_domains(
            spark, store_path, *source_paths
        ).snapshot()

    columns = "name_length created_at domain_status status_reason status_updated_at updated_at tld"
    assert collect_rows(
        store_snapshot.read(upkeep.WIDE_DOMAINS_TABLE),
        *columns.split(),
        "whois_birth",
        "whois_org"
    ) == [
        (1, *[None] * 8),
        (5, at_hour(0), "held", None, at_hour(2), at_hour(5), ".com", 0, ""),
    ]
    assert (
        store_snapshot.schema(upkeep.WIDE_DOMAINS_TABLE)[:6]
        == store_snapshot.schema(DEV.table)
        == DEV.schema
    )
    assert store_snapshot.tables[upkeep.WIDE_DOMAINS_TABLE].comment == DEV.comment


def test_purchase_orders_are_deduplicated_by_normalized_name(
    spark, tmp_path, store_path
):
    ranks = {
        "ü.com": 1,
        "Ü.com": 1,
        "xn--tda.com": 1,
        "A.net": 9,
        "a.net": 2,
        "a_b.org": 1,
        "new.org": 1,
    }
    existing_rows = [
        {"name": n, "page_rank": Decimal(rank), "valid": True, "censored": False}
        for n, rank in ranks.items()
    ]
    create_domains(
        spark,
        store_path,
        adopt=save(tmp_path, "dev_domains", [*existing_rows, {"name": "unlisted.com"}]),
    )
    checks_path = save(
        tmp_path,
        "availability_checks",
        [{"name": n, "available": n != "A.net"} for n in list(ranks)[:-1]],
    )
    store = shortlists.purchase_orders(spark, store_path, checks_path, "orders")
    assert collect_rows(store.read(shortlists.HELD_BACK_TABLE)) == [
        ("A.net", "a.net", "taken"),
        ("a_b.org", None, "malformed"),
        ("new.org", "new.org", "unchecked"),
        ("Ü.com", "xn--tda.com", "duplicate"),
        ("ü.com", "xn--tda.com", "duplicate"),
    ]

    new_checks = [
        {"check_id": 9 + n, "name": name, "available": True}
        for n, name in enumerate(["A.net", "new.org"])
    ]
    shortlists.purchase_orders(
        spark, store_path, save(tmp_path, "availability_checks", new_checks), "orders"
    )
    assert collect_rows(store.read("orders")) == [
        (name, name) for name in ("a.net", "new.org", "xn--tda.com")
    ]

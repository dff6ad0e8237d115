"""Test imports, exports and restores. All malformed input lines are synthetic."""

import itertools
import json
import random
import shutil
import uuid
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dropsift.errors import (
    ExportError,
)
from dropsift.plans import backups
from dropsift.plans.namespaces import create_domains
from dropsift.sources.store import Store
from tests.builders import collect_rows, save

CSV_LINES = {
    "a,true,FALSE,1.0005,": ("a", True, False, Decimal("1.001"), None),
    '"a,""b""","",,"-0.0005",True': ('a,"b"', None, None, Decimal("-0.001"), True),
    '"a\n",,,,': ("a\n", None, None, None, None),
    "NULL\\\t,,,999999999999999.9994,": (
        "NULL\\\t",
        None,
        None,
        Decimal("999999999999999.999"),
        None,
    ),
    "a,,,0." + "0" * 3 + "4" + "9" * 60 + ",": ("a", None, None, 0, None),
    '"' + 'é""' * 20_000 + '",,,,': ('é"' * 20_000, None, None, None, None),
    '"a,true,true,1,true': "broken_quoting",
    'a"b,,,,': "broken_quoting",
    '"a"b,,,,': "broken_quoting",
    "a,true,true,1": "wrong_field_count",
    "a,,,,,": "wrong_field_count",
    " ": "wrong_field_count",
    '"",,,,': "null_name",
    "a ,,,,": "space_in_name",
    "a,yes,,,": "bad_flag",
    "a,, true,,": "bad_flag",
    "a,,,,fal\u017fe": "bad_flag",
    **{
        f"a,,,{rank},": "rank_not_a_number"
        for rank in ("high", "NaN", "1e3", "+1", ".5", "1.", " 1", "٩")
    },
    "a,,,999999999999999.9995,": "rank_out_of_range",
    "a,,," + "9" * 60 + ",": "rank_out_of_range",
}

JSON_LINES = {
    '{"name": "a"}': ("a", None, None, 0, None),
    ' {"name": "", "page_rank": null, "valid": null} ': ("", None, None, None, None),
    r'{"name": "\u00e9\"\ud83c\udf3f", "page_rank": 4.0005}': (
        'é"🌿',
        None,
        None,
        Decimal("4.001"),
        None,
    ),
    '{"x": {"name": 1}, "Valid": 1, "seal": 1, "name": "a", "censored": true}': (
        "a",
        None,
        None,
        0,
        True,
    ),
    '{"name": "a", "page_rank": -25e-4, "available": false}': (
        "a",
        False,
        None,
        Decimal("-0.003"),
        None,
    ),
    '{"name": "a", "page_rank": 999999999999999.999}': (
        "a",
        None,
        None,
        Decimal("999999999999999.999"),
        None,
    ),
    **{
        f'{{"name": "a", "page_rank": {raw_rank}}}': (
            "a",
            None,
            None,
            Decimal(expected_rank),
            None,
        )
        for raw_rank, expected_rank in {
            "9.99999999999999999e14": "999999999999999.999",
            "1.23456789012345678e14": "123456789012345.678",
            "0.0004" + "9" * 60: "0",
            "-1e-999999999": "0",
        }.items()
    },
    '{"name": "a", "page_rank": 9.999999999999999995e14}': "rank_out_of_range",
    **dict.fromkeys(
        ['{"name": "a"', '[{"name": "a"}]', "null", '"a"', " ", "{'name': 'a'}"],
        "not_an_object",
    ),
    **{
        '{"name": "a"}' + suffix: "not_an_object"
        for suffix in (" x", "{}", ",{}", ',{"seal": 1}]', "]", ",")
    },
    '{"name": "a", "page_rank": NaN}': "not_an_object",
    **dict.fromkeys(["{}", '{"Name": "a"}', '{"name": null}'], "null_name"),
    **dict.fromkeys(
        ['{"name": 7}', '{"name": ["a"]}', '{"name": true}'], "name_not_a_string"
    ),
    r'{"name": "a\u0020b"}': "space_in_name",
    **{
        f'{{"name": "a", "valid": {flag}}}': "bad_flag"
        for flag in ('"true"', "1", "[]", '""')
    },
    **{
        f'{{"name": "a", "page_rank": {rank}}}': "rank_not_a_number"
        for rank in ('"1"', '"NaN"', "true", "{}")
    },
    **{
        f'{{"name": "a", "page_rank": {rank}}}': "rank_out_of_range"
        for rank in ("1e15", "1e999", "9" * 50)
    },
}


@pytest.fixture
def odd_store(spark, tmp_path, store_path):
    name_fragments = [
        "",
        "a",
        "|",
        '"',
        "\\",
        "\t",
        "\n",
        "\r",
        " ",
        "#",
        ",",
        "\ufeff",
        "\0",
        "🌿",
    ]
    names = {
        "".join(parts) for parts in itertools.product(name_fragments, repeat=3)
    } | {"NULL", "\\N", "name", "x" * 70_000}
    dev_rows = [
        {"id": 2**64 - n, "name": name, "page_rank": Decimal("-0.001")}
        for n, name in enumerate(names, start=1)
    ]
    prod_rows = [{"id": name, "name": name, "valid": True} for name in names] + [
        {"id": None, "name": "no id"}
    ]
    create_domains(
        spark, store_path, adopt=save(tmp_path, "dev_domains", dev_rows), unchecked=True
    )
    return create_domains(
        spark,
        store_path,
        namespace="prod",
        adopt=save(tmp_path, "prod_domains", prod_rows),
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_export_round_trip_preserves_values_and_schema(
    spark, tmp_path, odd_store, store_path, file_format
):
    backups.export_database(
        spark, store_path, str(tmp_path / "export"), file_format=file_format
    )
    restored = backups.import_database(
        spark, str(tmp_path / "restored"), str(tmp_path / "export"), unchecked=True
    )
    for table in ("dev_domains", "prod_domains"):
        assert restored.read(table).schema == odd_store.read(table).schema
        assert (
            set(collect_rows(restored.read(table)))
            ^ set(collect_rows(odd_store.read(table)))
            == set()
        )
        assert restored.read(table).count() == odd_store.read(table).count()
        assert (
            restored.snapshot().tables[table].comment
            == odd_store.snapshot().tables[table].comment
            is not None
        )


def test_parquet_export_has_small_zstd_row_groups(spark, tmp_path, store_path):
    with Store(spark, store_path).transaction() as transaction:
        transaction.replace("numbers", spark.range(0, 250_000, 1, 1))
    backups.export_database(spark, store_path, str(tmp_path / "export"))
    (metadata,) = (
        pq.ParquetFile(path).metadata
        for path in (tmp_path / "export").glob("*/*.parquet")
    )
    row_groups = [metadata.row_group(n) for n in range(metadata.num_row_groups)]
    assert [(group.num_rows, group.column(0).compression) for group in row_groups] == [
        (100_000, "ZSTD"),
        (100_000, "ZSTD"),
        (50_000, "ZSTD"),
    ]


def test_csv_export_is_pipe_delimited_with_a_header(spark, tmp_path, store_path):
    prod_path = save(tmp_path, "prod_domains", [{"id": "", "name": "a|b"}])
    create_domains(spark, store_path, namespace="prod", adopt=prod_path)
    backups.export_database(
        spark, store_path, str(tmp_path / "export"), file_format="csv"
    )
    (csv_path,) = (tmp_path / "export").glob("*/*.csv")
    assert csv_path.read_text() == 'id|name|valid|page_rank\n""|"a|b"||\n'


def test_existing_exports_and_tables_are_not_overwritten(
    spark, tmp_path, odd_store, store_path
):
    backups.export_database(spark, store_path, str(tmp_path / "export"))
    with pytest.raises(ExportError, match="holds an export"):
        backups.export_database(spark, store_path, str(tmp_path / "export"))
    with pytest.raises(ExportError, match="dev_domains, prod_domains"):
        backups.import_database(spark, store_path, str(tmp_path / "export"))


def test_failed_export_is_not_restored(spark, tmp_path, odd_store, store_path):
    (tmp_path / "prod_domains.parquet" / "part-0001.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="part-0001"):
        backups.export_database(spark, store_path, str(tmp_path / "export"))
    with pytest.raises(ExportError, match="not a complete export"):
        backups.import_database(
            spark, str(tmp_path / "restored"), str(tmp_path / "export")
        )


def test_truncated_export_restores_no_tables(spark, tmp_path, odd_store, store_path):
    export_dir = tmp_path / "export"
    backups.export_database(spark, store_path, str(export_dir), file_format="csv")
    last_table = json.loads((export_dir / "manifest.json").read_text())["tables"][-1]
    csv_path = next((export_dir / last_table["folder"]).glob("*.csv"))
    csv_path.write_bytes(csv_path.read_bytes()[:-100])
    with pytest.raises(ExportError, match="missing or changed"):
        backups.import_database(spark, str(tmp_path / "restored"), str(export_dir))
    assert Store(spark, str(tmp_path / "restored")).version() == 0


def test_restores_export_copied_without_hidden_files(
    spark, tmp_path, odd_store, store_path
):
    backups.export_database(spark, store_path, str(tmp_path / "export"))
    shutil.copytree(
        tmp_path / "export",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(".*", "_*"),
    )
    restored = backups.import_database(
        spark, str(tmp_path / "restored"), str(tmp_path / "copy"), unchecked=True
    )
    assert restored.read("dev_domains").count() == odd_store.read("dev_domains").count()

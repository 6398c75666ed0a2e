"""Tests for file and database sources. All file contents and credentials are synthetic."""

import csv
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from tests.awkward import FREE_TEXT_VALUES
from tests.support import make_arrow_table, collect_rows
from tillwatch.sources import exports, sheets
from tillwatch.sources.database import Database
from tillwatch.sources.schemas import SCHEMAS, SchemaError
from tillwatch.sources.tables import read_validated_table, read_table


def write_csv(path: Path, rows, line_end: str = "\n", lead: str = "") -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        file.write(lead)
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


def write_export(
    path: Path, records: list[dict], reverse: bool = False, line_end: str = "\n"
) -> str:
    columns = list(exports.HEADERS)[:: -1 if reverse else 1]
    preamble = line_end.join(["\ufeffExport", "", 'a "stray quote', ",,,", *"5678", ""])
    rows = [[exports.HEADERS[column] for column in columns]]
    rows += [[record.get(column) for column in columns] for record in records]
    return write_csv(path, rows, line_end, preamble)


def test_read_exports_preserves_line_order_across_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = [{"sent_to": f"w{n}", "amount": n} for n in range(1, 501)]
    files = {
        "one": write_export(tmp_path / "a [1] é.csv", records),
        "two": write_export(
            tmp_path / "b%20+.csv", records, reverse=True, line_end="\r\n"
        ),
        "with returns": write_export(tmp_path / "c.csv", records, line_end="\r"),
    }
    df = exports.read_exports(spark, files)
    assert df.dtypes == spark.createDataFrame([], SCHEMAS["competitor_export"]).dtypes
    assert collect_rows(df, "source", "line_no", "sent_to", "amount") == [
        (source, n, f"w{n}", n) for source in files for n in range(1, 501)
    ]


def test_read_exports_preserves_field_values(spark, tmp_path):
    records = [
        {"geo": ' a, "b" \\', "amount": "0.00000001"},
        {},
        {"geo": " ", "amount": "n/a"},
    ]
    df = exports.read_exports(
        spark, {"one": write_export(tmp_path / "one.csv", records)}
    )
    assert collect_rows(df, "line_no", "geo", "amount") == [
        (1, ' a, "b" \\', Decimal("0.00000001")),
        (2, None, None),
        (3, " ", None),
    ]


def test_export_with_missing_header_raises_schema_error(spark, tmp_path):
    path = write_csv(tmp_path / "short.csv", [exports.HEADERS.values()])
    with pytest.raises(SchemaError, match="short.csv lacks 'DATE TIME'"):
        exports.read_exports(spark, {"one": path})


def test_sheet_columns_are_resolved_by_header(spark, tmp_path):
    headers = {"id": "Id", "note": "Note (free, text)"}
    rows = [
        list(headers.values()),
        *([str(n), text] for n, text in enumerate(FREE_TEXT_VALUES)),
    ]
    files = {
        "May '23": write_csv(tmp_path / "May '23.csv", rows, lead="\ufeff"),
        "": write_csv(tmp_path / "other.csv", [["x", *reversed(row)] for row in rows]),
    }
    df = sheets.read_sheets_by_header(spark, files, headers)
    assert collect_rows(df) == sorted(
        (sheet, *row) for sheet in files for row in rows[1:]
    )
    with pytest.raises(SchemaError, match="lacks 'Reason'"):
        sheets.read_sheets_by_header(spark, files, {"reason": "Reason"})


def test_sheet_columns_are_resolved_by_position(spark, tmp_path):
    rows = [["", ""], ["z", "two\nlines"], ["", ""], ["a", "cr\r\nlf"]]
    files = {"May": write_csv(tmp_path / "may.csv", rows, line_end="\r\n")}
    df = sheets.read_sheets_by_position(spark, files, ["left", "right"])
    assert collect_rows(df) == [(n, "May", *row) for n, row in enumerate(rows[1:], 1)]
    with pytest.raises(SchemaError, match="2 columns, not 3"):
        sheets.read_sheets_by_position(spark, files, ["a", "b", "c"])


def test_write_sheets_round_trips_free_text(spark, tmp_path):
    df = spark.createDataFrame(
        list(enumerate(FREE_TEXT_VALUES)), "n int, note string"
    ).coalesce(1)
    sheets.write_sheets({"notes": df}, str(tmp_path))
    (path,) = (tmp_path / "notes").glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        assert [row["note"] for row in csv.DictReader(file)] == FREE_TEXT_VALUES


def test_schema_mismatch_and_missing_table_raise_descriptive_errors(spark, tmp_path):
    machines = make_arrow_table("machines", []).drop_columns("machine_id")
    pq.write_table(
        machines.rename_columns(["machine_id", "label"]), tmp_path / "machines.parquet"
    )
    with pytest.raises(
        SchemaError, match="machine_id is string, not bigint; .*machine_no is miss"
    ):
        read_validated_table(spark, str(tmp_path), "machines")
    with pytest.raises(FileNotFoundError, match="no table sites"):
        read_table(spark, str(tmp_path), "sites")


def test_jdbc_reads_are_partitioned_by_key_range(spark, monkeypatch):
    """Stub Spark's JDBC reader to record its options, so no database is needed."""
    load_calls = []

    def record_options(reader, **options):
        reader.given = getattr(reader, "given", {}) | options
        return reader

    def fake_load(reader):
        load_calls.append(reader.given)
        if "query" in reader.given:
            return spark.sql("SELECT 5L, 900L")
        return spark.sql("SELECT 15 AS group_id, 'x' AS extra, 5L AS machine_id")

    monkeypatch.setattr(DataFrameReader, "options", record_options)
    monkeypatch.setattr(
        DataFrameReader, "option", lambda reader, k, v: record_options(reader, **{k: v})
    )
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    database = Database(
        "jdbc:test", {"password": "made-up"}, {"machine_groups": "groups_view"}, 4
    )
    assert database.read(spark, "machine_groups").columns == ["machine_id", "group_id"]
    expected = dict(
        dbtable="groups_view", partitionColumn="machine_id", password="made-up"
    )
    expected |= dict(lowerBound=5, upperBound=900, numPartitions=4)
    assert expected.items() <= load_calls[-1].items()
    assert "made-up" not in repr(database)

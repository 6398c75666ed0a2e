"""Worksheet CSV input and output. Cells are read as strings, and blank cells as '', never null.

Cells may contain line breaks, so files are not splittable and each is read by a single task.
Spreadsheet programs limit the size of a sheet, and multiple sheets are read in parallel.
"""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.sources.files import Files, escape_glob
from tillwatch.sources.schemas import SchemaError

# Spreadsheets escape a quote inside a cell by doubling it.
CSV_DIALECT = {"quote": '"', "escape": '"'}
# Options for writing CSV output and reading it back.
OUTPUT_CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Size of the row id range reserved for each file, far above any spreadsheet's row limit.
IDS_PER_SHEET = 10**10


def parse_header(line: str) -> tuple[str, ...]:
    """Split a CSV header line into fields, stripping any leading byte order mark."""
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]), []))


def validate_headers(
    path: str, actual_headers: Sequence[str], required_headers: Mapping[str, str]
) -> None:
    """Raise `SchemaError` if any value of `required_headers` is missing from the file's header."""
    if missing := [
        header for header in required_headers.values() if header not in actual_headers
    ]:
        raise SchemaError(
            f"The header of {path} lacks {', '.join(map(repr, missing))}."
        )


def build_string_schema(n_columns: int) -> str:
    """Build a DDL schema of string columns named `_c0`, `_c1` and so on."""
    return ", ".join(f"_c{position} string" for position in range(n_columns))


def get_file_label(spark: SparkSession, files: Mapping[str, str]) -> Column:
    """Return a column that maps each scanned row's source file to its key in `files`."""
    fs = Files(spark, next(iter(files.values())))
    map_args = [
        F.lit(text)
        for name, path in files.items()
        for text in (fs.uri_path(path), name)
    ]
    path = F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")
    return F.try_element_at(F.create_map(*map_args), path)


def first_lines(
    spark: SparkSession, files: Mapping[str, str], n_lines: int
) -> dict[str, list[str]]:
    """Return the first `n_lines` lines of each file, padded with '' if the file is shorter."""
    if not files:
        raise ValueError("There are no files to read.")
    fs = Files(spark, next(iter(files.values())))
    lines_by_file = {
        name: fs.first_lines(path, n_lines) for name, path in files.items()
    }
    return {
        name: lines + [""] * (n_lines - len(lines))
        for name, lines in lines_by_file.items()
    }


def _read_grouped_by_header(
    spark: SparkSession, files: Mapping[str, str]
) -> list[tuple[str, tuple[str, ...], DataFrame]]:
    """Group files by header line, and return (sample path, parsed header, DataFrame) per group."""
    files_by_header = defaultdict(dict)
    for name, (line,) in first_lines(spark, files, 1).items():
        files_by_header[line][name] = files[name]
    groups = []
    for line, file_group in files_by_header.items():
        header = parse_header(line)
        line_sep = line.removeprefix(line.rstrip("\r\n")) or "\n"
        reader = spark.read.options(
            header=True, multiLine=True, lineSep=line_sep, **CSV_DIALECT
        )
        df = reader.schema(build_string_schema(max(len(header), 1))).csv(
            [escape_glob(path) for path in file_group.values()]
        )
        df = df.withColumn("sheet", get_file_label(spark, file_group))
        groups.append((next(iter(file_group.values())), header, df))
    return groups


def read_sheets_by_header(
    spark: SparkSession, files: Mapping[str, str], headers: Mapping[str, str]
) -> DataFrame:
    """Read `files`, a mapping of sheet name to path, matching columns by header.

    `headers` maps each output column name to its header, and a `sheet` column is added. Column
    order may differ between files, and extra columns are ignored.
    """
    dfs = []
    for path, actual_headers, df in _read_grouped_by_header(spark, files):
        validate_headers(path, actual_headers, headers)
        select_exprs = [
            f"coalesce(_c{actual_headers.index(header)}, '') AS {name}"
            for name, header in headers.items()
        ]
        dfs.append(df.selectExpr("sheet", *select_exprs))
    return reduce(DataFrame.union, dfs)


def read_sheets_by_position(
    spark: SparkSession, files: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Read `files`, a mapping of sheet name to path, assigning `columns` by position.

    Header text is ignored, and `row_id` and `sheet` columns are added. `row_id` numbers each file's
    data rows from 1, offset by the file's index times `IDS_PER_SHEET` to be unique across files.
    """
    dfs = []
    for path, actual_headers, df in _read_grouped_by_header(spark, files):
        if len(actual_headers) != len(columns):
            raise SchemaError(
                f"{path} has {len(actual_headers)} columns, not {len(columns)}."
            )
        dfs.append(df.toDF(*columns, "sheet").fillna(""))
    indexed_df = reduce(DataFrame.union, dfs).withColumn(
        "_read", F.monotonically_increasing_id()
    )
    row_number = (
        F.row_number().over(Window.partitionBy("sheet").orderBy("_read")).cast("bigint")
    )
    id_offset = (
        F.array_position(F.lit(list(files)), F.col("sheet")) - 1
    ) * IDS_PER_SHEET
    return indexed_df.select(
        (id_offset + row_number).alias("row_id"), "sheet", *columns
    )


def write_sheets(tables: Mapping[str, DataFrame], out_dir: str) -> None:
    """Write each table as spreadsheet-compatible CSV to a new `<out_dir>/<name>` directory."""
    for name, df in tables.items():
        df.write.options(**OUTPUT_CSV_OPTIONS).csv(f"{out_dir}/{name}")

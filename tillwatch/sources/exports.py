"""Reader for blockchain tracker CSV exports: free-text preamble, header, then ordered data rows."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import ordered
from tillwatch.sources import sheets
from tillwatch.sources.files import escape_glob

PREAMBLE_LINES = 8

# Maps each column name to its header in an export.
HEADERS = {
    "date_time": "DATE TIME",
    "risk": "RISK",
    "total_amount": "TOTAL AMOUNT",
    "transaction_id": "TRANSACTION ID",
    "received_from": "RECEIVED FROM",
    "sent_to": "SENT TO",
    "amount": "ADDR. AMOUNT",
    "entity_type": "ENTITY TYPE",
    "entity_name": "ENTITY NAME",
    "geo": "GEO",
}
_AMOUNT_COLUMNS = ("total_amount", "amount")


def read_exports(
    spark: SparkSession, files: Mapping[str, str], preamble_lines: int = PREAMBLE_LINES
) -> DataFrame:
    """Read `files`, a mapping of source name to path, into the `competitor_export` schema.

    `line_no` numbers each file's data lines from 1. Empty cells and unparseable amounts are null.
    Cells must not contain line breaks, so that large files can be read and numbered per split.
    """
    files_by_layout = defaultdict(dict)
    for source, head_lines in sheets.first_lines(
        spark, files, preamble_lines + 1
    ).items():
        header = sheets.parse_header(head_lines[-1])
        sheets.validate_headers(files[source], header, HEADERS)
        n_head_lines = sum(bool(line.strip("\ufeff\r\n")) for line in head_lines)
        files_by_layout[header, n_head_lines][source] = files[source]
    dfs = [
        _read_export_group(spark, file_group, *layout)
        for layout, file_group in files_by_layout.items()
    ]
    amount_cols = {
        name: F.col(name).try_cast("decimal(28,8)") for name in _AMOUNT_COLUMNS
    }
    return reduce(DataFrame.union, dfs).withColumns(amount_cols)


def _read_export_group(
    spark: SparkSession,
    files: Mapping[str, str],
    header: tuple[str, ...],
    n_head_lines: int,
) -> DataFrame:
    """Read files that share a header and have `n_head_lines` non-empty lines before the data."""
    lines_df = (
        spark.read.text([escape_glob(path) for path in files.values()])
        .filter("value <> ''")
        .select(
            "value",
            sheets.get_file_label(spark, files).alias("source"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("as_read"),
        )
    )
    numbered_df = ordered.with_window_columns_by_index(
        lines_df, ["source"], "as_read", slice_by="split", line=ordered.row_number()
    )
    cells = F.from_csv(
        "value", sheets.build_string_schema(len(header)), sheets.CSV_DIALECT
    )
    select_exprs = [
        f"nullif(cells._c{header.index(HEADERS[name])}, '') AS {name}"
        for name in HEADERS
    ]
    return (
        numbered_df.select(
            "source", (F.col("line") - n_head_lines).alias("line_no"), "value"
        )
        .filter("line_no > 0")
        .withColumn("cells", cells)
        .selectExpr("source", "line_no", *select_exprs)
    )

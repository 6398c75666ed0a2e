"""Helpers to generate synthetic text, write test corpora and compare results against DuckDB."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tests.support import assert_same_rows, get_sample_dir
from tillwatch.crosscheck import load_sql
from tillwatch.llm.piece_model import DEFAULT_MODEL

# Column names that the operators use internally.
CONFLICTING_COLUMNS = tuple("""
    doc_key _doc_key digest ids row line words measured removal removed secrets label position doc
    n_words block with.dot
    """.split())


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate `n_words` random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans(dict(zip("0123456789", "taenrisolu")))
    return " ".join(
        f"{rng.randrange(vocabulary)}o".translate(digit_to_letter)
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions in `text` with placeholders."""
    return " ".join(
        f"other{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\x0b\x0c\n"),
    (903, "İ K É\u00a0😀 \x00 a\x00 a\u2028b\x1c \u0085 </s>"),
    (904, generate_text(904, 30_000)),
    (905, "x" * 40_000),
    (906, generate_text(906, 60)),
    (906, generate_text(906, 60)),
    (906, generate_text(907, 60)),
    (None, generate_text(908, 60)),
    (None, None),
    (-(2**63), "one"),
]


def load_sample_rows(name: str = "sf0.001") -> list[tuple]:
    """Load the `(doc_id, text)` rows of a sample dataset."""
    table = pq.read_table(
        f"{get_sample_dir(name)}/documents.parquet", columns=["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))


def write_documents(
    data_dir: Path, rows: Iterable[tuple], benchmark: Iterable = ()
) -> str:
    """Write an input directory with the documents split round-robin across three Parquet files."""
    rows, benchmark = list(rows), list(benchmark)
    (data_dir / "documents.parquet").mkdir(parents=True)
    for part in range(3):
        part_rows = rows[part::3]
        columns = {
            "doc_id": pa.array([doc_id for doc_id, _ in part_rows], pa.int64()),
            "text": pa.array([text for _, text in part_rows], pa.string()),
            "n_chars": pa.array(
                [text and len(text) or None for _, text in part_rows], pa.int64()
            ),
            "source": pa.nulls(len(part_rows), pa.string()),
        }
        columns |= {
            name: pa.array([name] * len(part_rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
        pq.write_table(
            pa.table(columns), data_dir / "documents.parquet" / f"{part}.parquet"
        )
    benchmark_columns = [
        pa.array(range(len(benchmark)), pa.int64()),
        pa.array(benchmark, pa.string()),
    ]
    pq.write_table(
        pa.table(benchmark_columns, ["item_id", "text"]), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def write_sample_with_edge_cases(data_dir: Path, *extra_texts: str) -> str:
    """Write the smallest sample, the edge-case texts and `extra_texts`, each with a unique id."""
    return write_documents(
        data_dir,
        enumerate([*(t for _, t in load_sample_rows() + EDGE_CASE_ROWS), *extra_texts]),
    )


def assert_leading_columns_match_sql(
    df: DataFrame, query_name: str, data_dir: str, **tables: pa.Table
) -> None:
    """Assert that the leading columns of `df` match the DuckDB query's names, types and rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    for table_name, table in tables.items():
        connection.register(table_name, table)
    expected = connection.sql(load_sql(query_name)).to_arrow_table()
    actual = df.toArrow().select(range(expected.num_columns))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_extra_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert {row[-len(CONFLICTING_COLUMNS) :] for row in result.collect()} <= {
        CONFLICTING_COLUMNS
    }


def load_reference_tokenizer() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )

"""Case file storage, bucketed by case id so that writing or reading a case touches one partition.

Cases are sorted within each bucket, so Parquet statistics let reads skip unrelated row groups.
"""

import re
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.groups import anti_join, keep_matching
from tillwatch.sources.store import TableStore, Table, get_partitions

# A new store's default bucket count scales with its first run's request count, down to a minimum.
REQUESTS_PER_BUCKET = 10_000
MIN_BUCKETS = 8


def upsert_cases(
    store: TableStore,
    sections: Mapping[Table, DataFrame],
    requests: DataFrame,
    n_buckets: int | None = None,
) -> dict[str, DataFrame]:
    """Replace the requested cases' rows in each section, and return those rows as stored.

    The store persists its bucket count. Passing a different `n_buckets` repartitions all cases.
    """
    if n_buckets is not None and n_buckets < 1:
        raise ValueError("There must be at least one shelf.")
    section_names = {section.name for section in sections}
    stored_n_buckets = next(
        (
            _get_bucket_count(table)
            for table in store.tables()
            if table.name in section_names
        ),
        None,
    )
    n_buckets = (
        n_buckets
        or stored_n_buckets
        or max(requests.count() // REQUESTS_PER_BUCKET, MIN_BUCKETS)
    )
    bucketed_sections = {
        replace(section, partition=f"pmod(case_id, {n_buckets})"): df
        for section, df in sections.items()
    }
    affected_partitions = (
        get_partitions(next(iter(bucketed_sections)), requests)
        if n_buckets == stored_n_buckets
        else None
    )
    merged_sections = {
        table: df.union(
            anti_join(store.read(table, affected_partitions, df), requests, ["case_id"])
        )
        for table, df in bucketed_sections.items()
    }
    store.replace(merged_sections, affected_partitions)
    return {
        table.name: keep_matching(
            store.read(table, affected_partitions), requests, ["case_id"]
        )
        for table in bucketed_sections
    }


def fetch_case(store: TableStore, case_id: int) -> dict[str, DataFrame]:
    """Return one case's sorted rows from each stored section, keyed by section name."""
    case_filter = F.col("case_id") == case_id
    sections = {
        table.name: table.sort(
            store.read(table, [case_id % n_buckets]).filter(case_filter)
        )
        for table in store.tables()
        if (n_buckets := _get_bucket_count(table))
    }
    if not sections:
        raise FileNotFoundError(f"There are no case files in {store.folder}.")
    return sections


def _get_bucket_count(table: Table) -> int | None:
    match = re.fullmatch(r"pmod\(case_id, (\d+)\)", table.partition or "")
    return match and int(match[1])

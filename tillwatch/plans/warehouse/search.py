"""Parameterized analyst searches. User input is always bound, never interpolated into the SQL."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

TRANSACTIONS_BY_SURNAME = """
    SELECT t.txn_id, a.public_id, t.txn_time, t.cash, t.wallet
    FROM {txns} AS t JOIN {accounts} AS a ON t.account_pk = a.account_pk
    WHERE a.last_name = :surname
      AND t.txn_time >= CAST(:start AS timestamp_ntz)
      AND t.txn_time < CAST(:end AS timestamp_ntz)
      AND t.cash >= :least_cash
"""


def run_search(
    spark: SparkSession, sql: str, params: Mapping[str, object], **tables: DataFrame
) -> DataFrame:
    """Run `sql`, resolving `{name}` placeholders from `tables` and `:name` markers from `params`.

    Datetimes are bound as strings for the query to cast, since Spark would otherwise convert them
    from the system time zone to the session time zone.
    """
    bound_params = {
        name: value.isoformat(sep=" ") if isinstance(value, datetime) else value
        for name, value in params.items()
    }
    return spark.sql(sql, args=bound_params, **tables)

"""Parallel reads of the operational database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources.schemas import DATABASE_SCHEMAS, validate_schema


@dataclass(frozen=True)
class Database:
    """A JDBC source for the tables in `DATABASE_SCHEMAS`.

    `options` are Spark JDBC options, such as `user` and `password`. `relations` maps a table to a
    view or parenthesised subquery when the database uses different names.
    `connections` is the number of key range partitions read in parallel.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    connections: int = 32

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table's declared columns, range-partitioned on the first one."""
        columns = StructType.fromDDL(DATABASE_SCHEMAS[table]).fieldNames()
        relation = self.relations.get(table, table)
        reader = self._reader(spark).option("dbtable", relation)
        validate_schema(table, reader.load().schema)
        bounds_query = f"SELECT min({columns[0]}) AS lowest, max({columns[0]}) AS highest FROM {relation}"
        lower_bound, upper_bound = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=columns[0],
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        return reader.load().select(*columns)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"url": self.url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        return spark.read.format("jdbc").options(**options | dict(self.options))

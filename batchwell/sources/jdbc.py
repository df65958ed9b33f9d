"""Parallel reads and writes of relational database tables over JDBC."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from batchwell.errors import RowCountMismatchError
from batchwell.scratch import materialize_with_count


@dataclass(frozen=True)
class Database:
    """Database connection settings. ``properties`` holds Spark's JDBC options, such as ``user`` and ``password``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    chunk_rows: int = 10_000


class DatabaseTable:
    """A JDBC table that can be used in place of a stored table.

    ``name`` and ``split_key`` are interpolated into SQL without escaping.

    With a ``split_key`` (an integer column, ideally unique and indexed), reads are partitioned into key ranges of
    roughly equal size, one per connection. This avoids ``OFFSET`` pagination, where each page makes the database
    scan all preceding rows.

    JDBC transactions cannot span tasks, so tasks write to a staging table, and a single transaction then copies the
    rows to the target. A failed load leaves the target unchanged, and readers never see it empty or partially
    loaded. The database user therefore needs permission to create tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        split_key: str | None = None,
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.split_key = split_key

    def read(self) -> DataFrame:
        """Read the current rows. Filters and projections are pushed down to the database."""
        return self._scan(self.name, self.split_key)

    def query(
        self, sql: str, chunk_rows: int | None = None, split_key: str | None = None
    ) -> DataFrame:
        """Run a query in the database, replacing the ``{source}`` placeholder with this table's name.

        Pass one of the result's columns as ``split_key`` unless the result is small enough for one connection.
        """
        return self._scan(
            f"({sql.replace('{source}', self.name)}) query_result",
            split_key,
            chunk_rows,
        )

    def count(self) -> int:
        """Return the row count, computed in the database."""
        return self._count(self.name)

    def replace(self, df: DataFrame) -> int:
        """Overwrite all rows with ``df``, matching columns by name.

        An existing table keeps its definition; a missing table is created.
        """
        return self._load(df, keep_old=False)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` atomically."""
        return self._load(df, keep_old=True)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Overwrite the table with ``transform`` applied to its current rows. Not safe with concurrent writers."""
        return self.replace(transform(self.read()))

    def _scan(
        self, relation: str, split_key: str | None = None, chunk_rows: int | None = None
    ) -> DataFrame:
        predicates = self._key_ranges(relation, split_key) if split_key else None
        return self._read(relation, chunk_rows, predicates=predicates)

    def _read(
        self, relation: str, chunk_rows: int | None = None, **partition_options: object
    ) -> DataFrame:
        # Without a fetch size, some JDBC drivers buffer the entire result set in memory.
        properties = {
            **self.database.properties,
            "fetchsize": str(chunk_rows or self.database.chunk_rows),
        }
        return self.spark.read.jdbc(
            self.database.url, relation, properties=properties, **partition_options
        )

    def _count(self, table: str) -> int:
        return int(
            self._read(f"(SELECT COUNT(*) AS row_count FROM {table}) counted").first()[
                0
            ]
        )

    def _key_ranges(self, relation: str, key: str) -> list[str] | None:
        """Build partition predicates from the key's quantiles. Equal strides would cause skew, as IDs are clustered."""
        num_partitions = self.database.max_connections
        min_key, max_key = self._read(
            f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {relation}) bounds"
        ).first()
        if min_key == max_key or num_partitions == 1:
            return None
        partition_options = {
            "lowerBound": int(min_key),
            "upperBound": int(max_key),
            "numPartitions": num_partitions,
        }
        keys_df = self._read(
            f"(SELECT {key} FROM {relation}) split_keys",
            column=key,
            **partition_options,
        ).toDF("key")
        probabilities = [i / num_partitions for i in range(1, num_partitions)]
        bounds = sorted(
            {
                math.ceil(q)
                for q in keys_df.approxQuantile(
                    "key", probabilities, 0.1 / num_partitions
                )
            }
        )
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]

    def _load(self, df: DataFrame, keep_old: bool) -> int:
        staged_df, row_count = materialize_with_count(df)
        staging_table = f"batchwell_load_{uuid.uuid4().hex[:12]}"
        self._write(staged_df.limit(0), self.name, "ignore")
        self._write(staged_df.limit(0), staging_table, "errorifexists")
        try:
            self._write(staged_df, staging_table, "append")
            # If an executor is lost right after a task commits, Spark retries the task and inserts duplicate rows.
            if (loaded_count := self._count(staging_table)) != row_count:
                raise RowCountMismatchError(
                    f"{loaded_count} rows arrived instead of {row_count}; {self.name} is unchanged"
                )
            with self._transaction() as statement:
                quote = (
                    statement.getConnection().getMetaData().getIdentifierQuoteString()
                )
                column_map = {
                    name.lower(): name for name in self._read(self.name).columns
                }
                source_cols = ", ".join(
                    quote + name + quote for name in staged_df.columns
                )
                target_cols = ", ".join(
                    quote + column_map.get(name.lower(), name) + quote
                    for name in staged_df.columns
                )
                if not keep_old:
                    statement.executeUpdate(f"DELETE FROM {self.name}")
                statement.executeUpdate(
                    f"INSERT INTO {self.name} ({target_cols}) SELECT {source_cols} FROM {staging_table}"
                )
        finally:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging_table}")
        return row_count

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        options = {
            "batchsize": str(self.database.chunk_rows),
            "numPartitions": str(self.database.max_connections),
        }
        df.write.jdbc(
            self.database.url, table, mode, {**self.database.properties, **options}
        )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.database.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.database.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            # At weaker isolation levels, concurrent overwrites would miss each other's rows and leave both sets.
            connection.setTransactionIsolation(
                java.sql.Connection.TRANSACTION_SERIALIZABLE
            )
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

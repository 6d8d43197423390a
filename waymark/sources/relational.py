"""Read and write relational database tables in parallel over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_BUCKETS_PER_QUERY = 64
# Allowed partition skew, as a fraction of the target row count per connection.
_TOLERANCE = 0.2


class _HistogramBucket(NamedTuple):
    low: int
    high: int
    n_rows: int


def _key_stats_sql(key: str) -> str:
    return f"MIN({key}) AS low, MAX({key}) AS high, COUNT({key}) AS n_rows"


@dataclass(frozen=True)
class Database:
    """A JDBC-backed alternative to ``TableStore``. Each table's first column must be an integer key.

    ``options``, including credentials, are passed to Spark's JDBC source. ``connections`` limits the number of
    concurrent connections per read or write.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def _load(self, **options: object) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**{**self.options, "url": self.url, **options})
            .load()
        )

    def _histogram(
        self, table_name: str, key: str, low: int, high: int
    ) -> list[_HistogramBucket]:
        """Return the non-empty equal-width buckets from ``low`` to ``high``, each narrowed to its min and max key."""
        edges = sorted(
            {
                low + (high - low) * step // _BUCKETS_PER_QUERY
                for step in range(1, _BUCKETS_PER_QUERY)
            }
        )
        when_clauses = " ".join(
            f"WHEN {key} <= {edge} THEN {index}" for index, edge in enumerate(edges)
        )
        subquery = f"SELECT {key}, CASE {when_clauses} ELSE -1 END AS cell FROM {table_name} WHERE {key} BETWEEN {low} AND {high}"
        buckets = self._load(
            query=f"SELECT {_key_stats_sql(key)} FROM ({subquery}) cells GROUP BY cell"
        ).collect()
        return [_HistogramBucket(*map(int, bucket)) for bucket in buckets]

    def _quantiles(self, table_name: str, key: str) -> list[int]:
        """Compute partition boundaries that balance rows across connections, fetching only aggregates.

        Oversized buckets are subdivided. Buckets are narrowed to their actual keys, so an outlier costs one query.
        """
        low, high, n_rows = self._load(
            query=f"SELECT {_key_stats_sql(key)} FROM {table_name}"
        ).first()
        rows_per_partition = int(n_rows) / self.connections
        buckets = []
        pending = [_HistogramBucket(int(low), int(high), int(n_rows))] if n_rows else []
        while pending:
            bucket = pending.pop()
            if (
                bucket.n_rows > max(rows_per_partition * _TOLERANCE, _BUCKETS_PER_QUERY)
                and bucket.low < bucket.high
            ):
                pending += self._histogram(table_name, key, bucket.low, bucket.high)
            else:
                buckets.append(bucket)
        buckets.sort()
        partition_starts = {}
        for bucket, row_offset in zip(
            buckets, accumulate((bucket.n_rows for bucket in buckets), initial=0)
        ):
            partition_starts.setdefault(row_offset // rows_per_partition, bucket.low)
        return list(partition_starts.values())[1:]

    def read(self, table_name: str) -> DataFrame:
        """Read a table in key-range partitions of roughly equal size, regardless of key distribution."""
        unpartitioned_df = self._load(dbtable=table_name)
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        key = dialect.quoteIdentifier(unpartitioned_df.columns[0])
        if not (boundaries := self._quantiles(table_name, key)):
            return unpartitioned_df
        inner_predicates = (
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
        )
        predicates = [
            f"{key} < {boundaries[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {boundaries[-1]}",
        ]
        return self.spark.read.jdbc(
            self.url, table_name, predicates=predicates, properties=dict(self.options)
        )

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Recreate the tables sequentially from the given DataFrames."""
        options = {**self.options, "url": self.url, "numPartitions": self.connections}
        for table_name, df in tables.items():
            df.write.format("jdbc").options(**options, dbtable=table_name).mode(
                "overwrite"
            ).save()

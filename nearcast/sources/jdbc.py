"""JDBC source and sink for relational database tables."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from nearcast.scratch import cached
from nearcast.sources.base import Batch


class JdbcTable:
    """An existing database table. `options` (driver, user, password, etc.) are passed to Spark's JDBC connector.

    Set `split_column` to an integer column to partition reads across `connections` parallel
    connections; writes have the same connection limit. Without such a column, partition reads with
    `predicates` in the database's SQL dialect, such as hash buckets. Each row is assigned to the first
    predicate it matches, and one extra connection reads the unmatched rows.

    A plain append duplicates rows when a batch is replayed. For exactly-once appends, set `ledger` to
    an existing commit log table with the single column `batch_name varchar(64) primary key`.
    """

    def __init__(
        self,
        url: str,
        table: str,
        options: Mapping[str, str] | None = None,
        split_column: str | None = None,
        connections: int = 8,
        ledger: str | None = None,
        predicates: Sequence[str] = (),
    ):
        if split_column and predicates:
            raise ValueError("split a table by a column or by predicates, not both")
        self._url = url
        self._table = table
        self._options = {
            "fetchsize": "10000",
            "numPartitions": str(connections),
            **(options or {}),
        }
        self._split_column = split_column
        self._ledger = ledger
        self._predicates = list(predicates)

    def read(self, spark: SparkSession) -> DataFrame:
        if self._predicates:
            conditions = list(enumerate([*self._predicates, "1 = 1"]))
            first_match = f"CASE {' '.join(f'WHEN {condition} THEN {index}' for index, condition in conditions)} END"
            disjoint_predicates = [
                f"({condition}) AND {first_match} = {index}"
                for index, condition in conditions
            ]
            properties = {name: str(value) for name, value in self._options.items()}
            return spark.read.jdbc(
                self._url,
                self._table,
                predicates=disjoint_predicates,
                properties=properties,
            )
        partition_options = {}
        if column := self._split_column:
            bounds_query = (
                f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self._table}"
            )
            lower_bound, upper_bound = self._load(spark, query=bounds_query).collect()[
                0
            ]
            if lower_bound is not None:
                partition_options = {
                    "partitionColumn": column,
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                }
        return self._load(spark, dbtable=self._table, **partition_options)

    def exists(self, spark: SparkSession) -> bool:
        return True

    def write(self, df: DataFrame, batch: Batch) -> None:
        # Also fails fast if the table is missing; Spark would otherwise create it without keys or constraints.
        target_columns = {
            name.lower(): name
            for name in self._load(df.sparkSession, dbtable=self._table).columns
        }
        df = df.toDF(*[target_columns.get(name.lower(), name) for name in df.columns])
        if self._ledger is None:
            self._append(df, self._table)
            return
        with closing(self._connect(df.sparkSession)) as connection:
            if not self._is_recorded(connection, batch):
                self._append_and_record(connection, df, batch)

    def _append_and_record(self, connection, df: DataFrame, batch: Batch) -> None:
        """Load a staging table from the executors, then insert its rows and record the batch in one transaction."""
        quote = connection.getMetaData().getIdentifierQuoteString()
        columns = ", ".join(f"{quote}{name}{quote}" for name in df.columns)
        staging = f"nearcast_staging_{uuid4().hex}"
        _execute(
            connection,
            f"CREATE TABLE {staging} AS SELECT {columns} FROM {self._table} WITH NO DATA",
        )
        try:
            # Observed metrics stay at 0 in a JDBC write, so cache the DataFrame and count it instead.
            with cached(df):
                expected = df.count()
                self._append(df, staging)
            with _transaction(connection):
                _execute(
                    connection,
                    f"INSERT INTO {self._ledger} (batch_name) VALUES (?)",
                    str(batch),
                )
                inserted = _execute(
                    connection,
                    f"INSERT INTO {self._table} ({columns}) SELECT {columns} FROM {staging}",
                )
                if inserted != expected:
                    # A task that is lost after committing is retried, which duplicates its rows.
                    raise RuntimeError(
                        f"staged {inserted} rows instead of {expected}; run batch {batch} again"
                    )
        finally:
            _execute(connection, f"DROP TABLE {staging}")

    def _is_recorded(self, connection, batch: Batch) -> bool:
        with closing(
            connection.prepareStatement(
                f"SELECT 1 FROM {self._ledger} WHERE batch_name = ?"
            )
        ) as statement:
            statement.setString(1, str(batch))
            return statement.executeQuery().next()

    def _load(self, spark: SparkSession, **read_options) -> DataFrame:
        return spark.read.load(
            format="jdbc", url=self._url, **(self._options | read_options)
        )

    def _append(self, df: DataFrame, table: str) -> None:
        df.write.save(
            format="jdbc", mode="append", url=self._url, dbtable=table, **self._options
        )

    def _connect(self, spark: SparkSession):
        properties = spark._jvm.java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, str(value))
        return spark._jvm.java.sql.DriverManager.getConnection(self._url, properties)


def _execute(connection, sql: str, *parameters: str) -> int:
    with closing(connection.prepareStatement(sql)) as statement:
        for position, parameter in enumerate(parameters, start=1):
            statement.setString(position, parameter)
        return statement.executeLargeUpdate()


@contextmanager
def _transaction(connection) -> Iterator[None]:
    connection.setAutoCommit(False)
    try:
        yield
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.setAutoCommit(True)

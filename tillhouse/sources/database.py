"""JDBC database access. Executors read and write the data; the driver only issues SQL statements."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import validate_table_name

log = logging.getLogger(__name__)

# Without a fetch size, some databases return the entire result set at once. Timestamps have no time zone.
_DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}
_DEFAULT_CONNECTIONS = 16
# JDBC URL prefixes of databases where TRUNCATE is transactional.
_TRANSACTIONAL_TRUNCATE_PREFIXES = (
    "jdbc:postgresql:",
    "jdbc:sqlserver:",
    "jdbc:derby:",
)


class Database:
    """JDBC client configured with Spark's JDBC data source ``options`` (``url``, ``user``, ``password``, etc.)."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        self._options = {**_DEFAULT_OPTIONS, **options}
        self._url = self._options.pop("url")
        self.connections = int(self._options.pop("numPartitions", _DEFAULT_CONNECTIONS))
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._url)

    def is_reachable(self) -> bool:
        try:
            with self._connection():
                return True
        except Py4JJavaError as error:
            log.warning(
                "no connection to the database: %s",
                error.java_exception.getClass().getName(),
            )
            return False

    def quote(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    def emptying(self, table: str) -> str:
        """Return the SQL statement that deletes all rows from a table.

        TRUNCATE is much cheaper than DELETE, so it is the default wherever it can be rolled back.
        The ``truncate`` option overrides this choice.
        """
        if (
            self._options.get(
                "truncate", str(self._url.startswith(_TRANSACTIONAL_TRUNCATE_PREFIXES))
            ).lower()
            == "true"
        ):
            return self._dialect.getTruncateQuery(validate_table_name(table))
        return f"DELETE FROM {validate_table_name(table)}"

    def has_table(self, table: str) -> bool:
        with self._connection() as connection:
            try:
                connection.createStatement().execute(
                    self._dialect.getTableExistsQuery(validate_table_name(table))
                )
            except Py4JJavaError as error:
                if self._dialect.isObjectNotFoundException(error.java_exception):
                    return False
                raise
        return True

    def read(self, table: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read a table using one connection per predicate."""
        table = validate_table_name(table)
        return self.spark.read.jdbc(
            self._url, table, predicates=predicates, properties=self._options
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.jdbc(
            self._url, f"({sql}) answer", properties=self._options
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` using at most ``connections`` concurrent connections, creating the table if needed."""
        options = {**self._options, "numPartitions": str(self.connections)}
        df.write.jdbc(self._url, validate_table_name(table), "append", options)

    def transact(self, statements: Iterable[str]) -> None:
        """Execute the statements in a single transaction, rolling back on failure."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                jdbc_statement = connection.createStatement()
                for statement in statements:
                    jdbc_statement.execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def _connection(self) -> Iterator:
        # Use Spark's connection factory because it also finds JDBC drivers added with --jars.
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self._url, "unused", jvm.PythonUtils.toScalaMap(self._options)
        )
        connection = self._dialect.createConnectionFactory(options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()

"""JDBC access to a relational copy of the star schema, with database-enforced constraints.

The SQL targets the common subset of PostgreSQL and Derby, and relies on transactional DDL.
"""

import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import parse_qsl, unquote, urlencode, urlsplit

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.staging import scratch_scope, stage
from meterhouse.schemas import LOAD_TIME, Field, Table

URL_SETTING = "spark.meterhouse.database.url"
URL_VARIABLE = "DATABASE_URL"
CONNECTIONS_SETTING = "spark.meterhouse.database.connections"


def get_jdbc_url(spark: SparkSession) -> str | None:
    """Return the JDBC URL, if set, from the session config, falling back to the environment.

    Also accepts the URI format used by hosting services: `postgresql://user:password@host/name`.
    """
    url = spark.conf.get(URL_SETTING, None) or os.environ.get(URL_VARIABLE)
    parts = urlsplit(url or "")
    if parts.scheme not in ("postgres", "postgresql"):
        return url
    credentials = {"user": parts.username, "password": parts.password}
    params = parse_qsl(parts.query) + [
        (key, unquote(v)) for key, v in credentials.items() if v
    ]
    return f"jdbc:postgresql://{parts.netloc.rpartition('@')[2]}{parts.path}?{urlencode(params)}"


def _key_constraint_statements(table: Table, name: str) -> list[str]:
    unique_keys = [f"UNIQUE ({field.name})" for field in table.fields if field.unique]
    return [
        f"ALTER TABLE {name} ADD {key}"
        for key in (f"PRIMARY KEY ({table.key})", *unique_keys)
    ]


def _fk_and_check_statements(table_names: Mapping[Table, str]) -> list[str]:
    """Build statements that add foreign key and check constraints, using the given table names."""
    statements = []
    for table, name in table_names.items():
        for field in table.fields:
            if field.parent:
                fk_clause = f"({field.name}) REFERENCES {table_names[field.parent]}"
                statements.append(f"ALTER TABLE {name} ADD FOREIGN KEY {fk_clause}")
            if field.non_negative:
                statements.append(f"ALTER TABLE {name} ADD CHECK ({field.name} >= 0)")
    return statements


class Database:
    """A JDBC database client. `CONNECTIONS_SETTING` limits the number of concurrent write tasks."""

    def __init__(self, spark: SparkSession, url: str | None = None):
        self.spark = spark
        self.url = url or get_jdbc_url(spark)
        self.connections = int(spark.conf.get(CONNECTIONS_SETTING, "8"))
        if not self.url or not self.url.startswith("jdbc:"):
            raise ValueError(
                f"No JDBC address for the database: set {URL_SETTING} or {URL_VARIABLE} "
                "to one such as jdbc:postgresql://host/name."
            )
        self._is_derby = self.url.startswith("jdbc:derby:")

    @contextmanager
    def _transaction(self) -> Iterator:
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(self.url)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def execute(self, statements: Iterable[str]) -> None:
        """Run statements in one transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.format("jdbc").options(url=self.url, query=sql).load()

    def _exists(self, name: str) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            identifier = name.upper() if metadata.storesUpperCaseIdentifiers() else name
            return metadata.getTables(
                None, connection.getSchema(), identifier, None
            ).next()

    def _column(self, field: Field) -> str:
        # Derby measures length in UTF-16 code units, and a character can take two.
        units_per_char = 2 if self._is_derby else 1
        sql_type = (
            f"varchar({field.max_length * units_per_char})"
            if field.max_length
            else field.type
        )
        not_null = " NOT NULL" if field.required else ""
        default = " DEFAULT CURRENT_TIMESTAMP" if field is LOAD_TIME else ""
        return f"{field.name} {sql_type}{default}{not_null}"

    def _create(self, table: Table, name: str) -> str:
        return f"CREATE TABLE {name} ({', '.join(map(self._column, table.fields))})"

    def _dropping(self, object_type: str, names: Iterable[str]) -> list[str]:
        return [f"DROP {object_type} {name}" for name in names if self._exists(name)]

    def _renaming(self, name: str, new_name: str) -> str:
        if self._is_derby:
            return f"RENAME TABLE {name} TO {new_name}"
        return f"ALTER TABLE {name} RENAME TO {new_name}"

    def count(self, name: str) -> int:
        """Return the row count of a table or view."""
        return self.query(f"SELECT COUNT(*) AS stored FROM {name}").first()[0]

    def exactly(self, expr: str) -> str:
        """Wrap a SQL string expression to compare by code point, including trailing spaces."""
        return f"{expr} || '\0'" if self._is_derby else f'{expr} COLLATE "C"'

    def _insert(self, table: Table, df: DataFrame, name: str) -> int:
        """Append `df` to a table and return its row count.

        The rows are staged first so that the connection limit doesn't cap upstream parallelism.
        """
        with scratch_scope():
            df = stage(table.conform(df).drop(LOAD_TIME.name))
            options = {"numPartitions": self.connections, "batchsize": 10_000}
            df.write.options(**options).jdbc(self.url, name, "append")
            return df.count()

    def _upload(self, table: Table, df: DataFrame, name: str) -> int:
        """Load `df` into a new table, add primary and unique keys, and return the input count."""
        self.execute([self._create(table, name)])
        expected_count = self._insert(table, df, name)
        if self.count(name) > expected_count:
            # Remove duplicates written by a task that was retried after it had committed.
            dedup_name = f"{name}_once"
            columns = ", ".join(
                column for column in table.columns if column != LOAD_TIME.name
            )
            dedup_sql = f"INSERT INTO {dedup_name} ({columns}) SELECT DISTINCT {columns} FROM {name}"
            swap_ddl = [f"DROP TABLE {name}", self._renaming(dedup_name, name)]
            self.execute([self._create(table, dedup_name), dedup_sql, *swap_ddl])
        self.execute(_key_constraint_statements(table, name))
        return expected_count

    def _swap(
        self, tables: Iterable[Table], table_ddl: list[str], views: Mapping[str, str]
    ) -> None:
        """Drop the views and tables, children first, and recreate them in a single transaction."""
        names = [table.sql_name for table in tables]
        drop_ddl = self._dropping("VIEW", views) + self._dropping(
            "TABLE", reversed(names)
        )
        view_ddl = [f"CREATE VIEW {name} AS {query}" for name, query in views.items()]
        self.execute(drop_ddl + table_ddl + view_ddl)

    def recreate(self, tables: Iterable[Table], views: Mapping[str, str]) -> None:
        """Create empty tables and their views, dropping existing ones. Pass parent tables first."""
        names = {table: table.sql_name for table in tables}
        table_ddl = []
        for table, name in names.items():
            table_ddl += [
                self._create(table, name),
                *_key_constraint_statements(table, name),
            ]
        self._swap(names, table_ddl + _fk_and_check_statements(names), views)

    def fill(self, table_dfs: Mapping[Table, DataFrame]) -> dict[Table, int]:
        """Load empty tables in place, given parents first. If a load fails, all are cleared."""
        if non_empty := [
            table.sql_name for table in table_dfs if self.count(table.sql_name)
        ]:
            raise ValueError(
                f"Only empty tables can be filled, unlike {', '.join(non_empty)}."
            )
        try:
            return {t: self._insert(t, df, t.sql_name) for t, df in table_dfs.items()}
        except Exception:
            self.execute(
                f"DELETE FROM {table.sql_name}" for table in reversed(list(table_dfs))
            )
            raise

    def materialise(self, table: Table, query: str) -> None:
        """Overwrite a table with a query's result in one transaction, creating it if missing."""
        name = table.sql_name
        setup_sql = (
            f"TRUNCATE TABLE {name}"
            if self._exists(name)
            else self._create(table, name)
        )
        self.execute([setup_sql, f"INSERT INTO {name} {query}"])

    def replace(
        self, table_dfs: Mapping[Table, DataFrame], views: Mapping[str, str]
    ) -> dict[Table, int]:
        """Replace tables, given parents first, and their views. Return input row counts by table.

        Each row is written once, to a staging table whose constraints are added after the load. One
        transaction swaps the staging tables in. On any error the existing tables are unchanged.
        """
        run_id = uuid.uuid4().hex[:12]
        staging_names = {table: f"{table.sql_name}_{run_id}" for table in table_dfs}
        target_names = {table: table.sql_name for table in table_dfs}
        try:
            counts = {
                t: self._upload(t, df, staging_names[t]) for t, df in table_dfs.items()
            }
            # Derby can't rename a table involved in a foreign key or check constraint.
            pre_swap_ddl, post_swap_ddl = (
                ([], _fk_and_check_statements(target_names))
                if self._is_derby
                else (_fk_and_check_statements(staging_names), [])
            )
            self.execute(pre_swap_ddl)
            self._swap(
                target_names,
                [
                    self._renaming(staging_names[t], target_names[t])
                    for t in target_names
                ]
                + post_swap_ddl,
                views,
            )
        finally:
            self.execute(self._dropping("TABLE", reversed(staging_names.values())))
        return counts

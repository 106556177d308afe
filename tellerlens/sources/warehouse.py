"""Versioned table storage within a catalog namespace.

Each table written here is a view over one or more parts named `<table>__v<number>`. Parts are
immutable managed tables in the catalog's default format. Every write adds a part and then
atomically redefines the view. As a result, an interrupted write leaves either the old or the new
version, properties are committed together with the data, and no files are moved. The previous
version's parts are retained for in-flight readers and for `restore_previous`.
"""

import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from tellerlens.functions.quoting import identifier, string_literal
from tellerlens.runtime import map_concurrently, materialize
from tellerlens.sources.files import get_raw_path, read_raw

log = logging.getLogger(__name__)

Properties = Mapping[str, str]

# Every reader broadcasts a patch's keys, so patches over these limits are compacted into the table.
MAX_PATCH_ROWS = 1_000_000
MAX_PATCH_FRACTION = 0.5

_PREVIOUS_PROPERTY = "tellerlens.previous"
_PARTITION_BY_PROPERTY = "tellerlens.partition_by"
_SOURCES_PROPERTY = "tellerlens.sources"

# In a patch, this flag distinguishes key-only tombstones from the new data rows.
_CHANGED_KEY_COLUMN = "_changed_key"


class Warehouse:
    """Reads and writes tables by unqualified name within `namespace`.

    `namespace` is `schema` or `catalog.schema`. `on_stored` is called with the table name after
    each new version is committed; any exception it raises fails the job. Concurrent writes to the
    same table are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        on_stored: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.namespace = namespace
        self._prefix = ".".join(identifier(part) for part in namespace.split("."))
        self._on_stored = on_stored

    @classmethod
    def create(
        cls, spark: SparkSession, namespace: str, location: str | None = None
    ) -> Self:
        """Return a warehouse for `namespace`, creating the namespace if it does not exist."""
        warehouse = cls(spark, namespace)
        location_clause = f" LOCATION {string_literal(location)}" if location else ""
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {warehouse._prefix}{location_clause}"
        )
        return warehouse

    def without_history(self) -> Self:
        """Return a warehouse on this namespace that purges a table's old versions on each write."""

        def purge_history(table: str) -> None:
            self.forget_previous(table)
            if self._on_stored:
                self._on_stored(table)

        return type(self)(self.spark, self.namespace, purge_history)

    def qualified(self, table: str) -> str:
        return f"{self._prefix}.{identifier(table)}"

    def attach_raw(self, folder: str, tables: Iterable[str]) -> None:
        """Register raw Parquet data as external tables, without moving or modifying the files."""
        for table in tables:
            if self.exists(table):
                log.warning("Keeping the %s that %s already has", table, self.namespace)
                continue
            # Read first to fail fast on a bad path; an external table on it would just look empty.
            schema_ddl = read_raw(self.spark, folder, table).schema.toDDL()
            self.spark.sql(
                f"CREATE TABLE {self.qualified(table)} ({schema_ddl}) USING parquet"
                f" LOCATION {string_literal(get_raw_path(folder, table))}"
            )

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read the current version, which stays readable until the table is written twice more."""
        # Run the view's query directly, since the view itself hides each row's file metadata.
        view_sql = self._definition(table)
        return (
            self.spark.sql(view_sql)
            if view_sql
            else self.spark.table(self.qualified(table))
        )

    def read_all(self, tables: Mapping[str, str]) -> dict[str, DataFrame]:
        return dict(
            zip(
                tables,
                map_concurrently(self.spark, self.read, tables.values()),
                strict=True,
            )
        )

    def read_previous(self, table: str) -> DataFrame | None:
        previous_sql = self._all_properties(table).get(_PREVIOUS_PROPERTY)
        return self.spark.sql(previous_sql) if previous_sql else None

    def version(self, table: str) -> int | None:
        """Return the current version number, or None if the table was not written by this class."""
        return max(_parse_part_versions(table, self._definition(table)), default=None)

    def properties(self, table: str) -> dict[str, str]:
        """Return the properties set on the current version, or an empty dict for a missing table."""
        all_properties = self._all_properties(table)
        return {
            name: all_properties[name]
            for name in all_properties.keys()
            - {_PREVIOUS_PROPERTY, _PARTITION_BY_PROPERTY}
        }

    def set_properties(self, table: str, properties: Properties) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._head(table)} SET {_build_tblproperties_clause(properties)}"
        )

    def built_from(self, *sources: str) -> dict[str, str]:
        """Return a lineage property with the current versions of `sources`, for `is_current`."""
        versions = {source: self.version(source) for source in sources}
        return {} if None in versions.values() else {_SOURCES_PROPERTY: str(versions)}

    def is_current(self, table: str, *sources: str) -> bool:
        """Return whether all `sources` are still at the versions recorded by `built_from`."""
        recorded_versions = self.properties(table).get(_SOURCES_PROPERTY)
        return recorded_versions is not None and recorded_versions == self.built_from(
            *sources
        ).get(_SOURCES_PROPERTY)

    def replace(
        self,
        table: str,
        df: DataFrame,
        properties: Properties | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create or replace a table. `df` may be derived from the table it replaces."""
        self._publish(
            table,
            df,
            properties,
            partition_by,
            lambda version: self._stack(table, [version]),
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several independent tables concurrently."""
        map_concurrently(
            self.spark, lambda table: self.replace(table, tables[table]), tables
        )

    def append(
        self, table: str, df: DataFrame, properties: Properties | None = None
    ) -> None:
        """Atomically append rows, matching columns by name. Create the table if it is missing.

        Appended parts are compacted like carries in a binary counter, so n appends leave about
        log n parts and write each row about log n times. This never rewrites the first part.
        """
        if not self.exists(table):
            return self.replace(table, df, properties)
        base_versions, patch_version = self._layout(table)
        existing_df = self.read(table)
        partition_by = self._partition_by(table)
        df = df.select(*map(identifier, existing_df.columns)).to(
            existing_df.schema.toNullable()
        )
        if patch_version or not base_versions:
            return self.replace(table, existing_df.union(df), properties, partition_by)
        next_version = base_versions[-1] + 1
        while (
            len(base_versions) > 1
            and base_versions[-1] - base_versions[-2]
            <= next_version - base_versions[-1]
        ):
            df = self.spark.table(self._part(table, base_versions.pop())).union(df)
        self._publish(
            table,
            df,
            properties,
            partition_by,
            lambda version: self._stack(table, [*base_versions, version]),
        )

    def patch(
        self,
        table: str,
        key: str,
        changed_keys: DataFrame,
        updates_df: DataFrame,
        properties: Properties | None = None,
    ) -> None:
        """Replace all rows whose `key` is in `changed_keys` (null-safe match) with `updates_df`.

        This is merge-on-read: only a small part with the cumulative changes is written, and readers
        apply it to the base data without a shuffle. Once the patch grows too large, the table is
        rewritten in full.
        """
        base_versions, patch_version = self._layout(table)
        base_df = (
            self.spark.sql(self._stack(table, base_versions))
            if base_versions
            else self.read(table)
        )
        tombstones = changed_keys.select(key, lit(True).alias(_CHANGED_KEY_COLUMN))
        patch_df = updates_df.select(
            *map(identifier, base_df.columns), lit(False).alias(_CHANGED_KEY_COLUMN)
        )
        patch_df = patch_df.unionByName(tombstones, allowMissingColumns=True)
        if patch_version:
            previous_patch_df = self.spark.table(self._part(table, patch_version))
            patch_df = patch_df.unionByName(
                _anti_join(previous_patch_df, tombstones, key)
            )
        patch_df = materialize(patch_df)
        patch_row_count = patch_df.count()
        partition_by = self._partition_by(table)
        if not base_versions or patch_row_count > min(
            MAX_PATCH_ROWS, MAX_PATCH_FRACTION * base_df.count()
        ):
            unchanged_df = _anti_join(
                base_df, patch_df.filter(_CHANGED_KEY_COLUMN), key
            )
            compacted_df = unchanged_df.union(
                patch_df.filter(f"NOT {_CHANGED_KEY_COLUMN}").drop(_CHANGED_KEY_COLUMN)
            )
            return self.replace(table, compacted_df, properties, partition_by)

        def build_view_sql(version: int) -> str:
            return f"""
                SELECT /*+ BROADCAST(patch) */ bulk.* FROM ({self._stack(table, base_versions)}) bulk
                LEFT ANTI JOIN {self._part(table, version)} patch
                ON patch.{_CHANGED_KEY_COLUMN} AND bulk.{identifier(key)} <=> patch.{identifier(key)}
                UNION ALL
                SELECT * EXCEPT ({_CHANGED_KEY_COLUMN}) FROM {self._part(table, version)} WHERE NOT {_CHANGED_KEY_COLUMN}"""

        self._publish(table, patch_df, properties, partition_by, build_view_sql)

    def restore_previous(self, table: str) -> None:
        """Swap the current and previous versions. This is a metadata-only operation."""
        previous_sql = self._all_properties(table).get(_PREVIOUS_PROPERTY)
        if not previous_sql:
            raise LookupError(f"{self.namespace}.{table} has no previous version.")
        previous_head = self._part(
            table, max(_parse_part_versions(table, previous_sql))
        )
        properties_clause = _build_tblproperties_clause(
            {_PREVIOUS_PROPERTY: self._definition(table)}
        )
        self.spark.sql(f"ALTER TABLE {previous_head} SET {properties_clause}")
        self._point(table, previous_sql)

    def forget_previous(self, table: str) -> None:
        """Purge all parts that the current version does not reference, bypassing the trash."""
        if self.version(table) is not None:
            self.set_properties(table, {_PREVIOUS_PROPERTY: ""})
        referenced_versions = _parse_part_versions(table, self._definition(table))
        for version in self._listed_parts(table) - referenced_versions:
            self.spark.sql(f"DROP TABLE {self._part(table, version)} PURGE")

    def _publish(
        self,
        table: str,
        df: DataFrame,
        properties: Properties | None,
        partition_by: Sequence[str],
        build_view_sql: Callable[[int], str],
    ) -> None:
        """Write `df` as a new part, then redefine the view as `build_view_sql(new_version)`."""
        previous_sql = self._definition(table)
        existing_versions = self._listed_parts(table)
        new_version = max(existing_versions, default=0) + 1
        internal_properties = {
            _PREVIOUS_PROPERTY: previous_sql,
            _PARTITION_BY_PROPERTY: ",".join(partition_by),
        }
        self._write(
            self._part(table, new_version),
            df,
            {**(properties or {}), **internal_properties},
            partition_by,
        )
        if not previous_sql and self.exists(table):
            # Drop the unversioned table of the same name. An external table keeps its files.
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
        self._point(table, build_view_sql(new_version))
        for stale_version in existing_versions - _parse_part_versions(
            table, previous_sql
        ):
            self.spark.sql(f"DROP TABLE {self._part(table, stale_version)}")
        log.info("Stored %s.%s", self.namespace, table)
        if self._on_stored:
            self._on_stored(table)

    def _write(
        self,
        part_table: str,
        df: DataFrame,
        properties: Properties,
        partition_by: Sequence[str],
    ) -> None:
        data_columns = (name for name in df.columns if name not in partition_by)
        df = df.select(*map(identifier, [*data_columns, *partition_by]))
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
        )
        self.spark.sql(
            f"CREATE TABLE {part_table} ({df.schema.toNullable().toDDL()})"
            f" {partition_clause if partition_by else ''} {_build_tblproperties_clause(properties)}"
        )
        df.write.insertInto(part_table)

    def _point(self, table: str, view_sql: str) -> None:
        command = "ALTER" if self.exists(table) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.qualified(table)} AS {view_sql}")

    def _definition(self, table: str) -> str:
        """Return the view SQL of a table written by this class, or an empty string otherwise."""
        if not self.exists(table):
            return ""
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.qualified(table)}").collect()
        view_sql = next((row[1] for row in details if row[0] == "View Text"), "")
        return view_sql if _parse_part_versions(table, view_sql) else ""

    def _layout(self, table: str) -> tuple[list[int], int | None]:
        """Return the versions of the table's base parts and of its patch (None if it has none)."""
        view_sql = self._definition(table)
        versions = sorted(_parse_part_versions(table, view_sql))
        return (
            (versions[:-1], versions[-1])
            if f"NOT {_CHANGED_KEY_COLUMN}" in view_sql
            else (versions, None)
        )

    def _stack(self, table: str, versions: Iterable[int]) -> str:
        return " UNION ALL ".join(
            f"SELECT * FROM {self._part(table, v)}" for v in versions
        )

    def _part(self, table: str, version: int) -> str:
        return self.qualified(f"{table}__v{version}")

    def _head(self, table: str) -> str:
        """Return the qualified name of the part or unversioned table that holds the properties."""
        version = self.version(table)
        return self.qualified(table) if version is None else self._part(table, version)

    def _listed_parts(self, table: str) -> set[int]:
        pattern = string_literal(f"{table}__v*")
        part_tables = self.spark.sql(
            f"SHOW TABLES IN {self._prefix} LIKE {pattern}"
        ).collect()
        return _parse_part_versions(
            table, " ".join(identifier(row.tableName) for row in part_tables)
        )

    def _all_properties(self, table: str) -> dict[str, str]:
        if not self.exists(table):
            return {}
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._head(table)}").collect())

    def _partition_by(self, table: str) -> list[str]:
        return re.findall(
            "[^,]+", self._all_properties(table).get(_PARTITION_BY_PROPERTY, "")
        )


def _parse_part_versions(table: str, sql: str) -> set[int]:
    return set(
        map(int, re.findall(rf"`{re.escape(table)}__v(\d+)`", sql, re.IGNORECASE))
    )


def _anti_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    keys_df = right_df.select(col(key).alias("_other_key"))
    if keys_df.count() <= MAX_PATCH_ROWS:
        keys_df = broadcast(keys_df)
    return left_df.join(keys_df, col(key).eqNullSafe(col("_other_key")), "left_anti")


def _build_tblproperties_clause(properties: Properties) -> str:
    pairs = (
        f"{string_literal(key)} = {string_literal(value)}"
        for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"

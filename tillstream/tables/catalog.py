"""Register tables in the catalog with comments and properties, so SQL users can discover them by layer."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillstream.functions.text import quoted

LAYERS = {
    "landing_zone": "Files as their senders delivered them",
    "bronze": "Raw rows, with the file that each came from",
    "silver": "Typed and validated rows, with changes applied",
    "gold": "Figures that are ready for reports",
}


@dataclass(frozen=True)
class TableMetadata:
    """Catalog metadata for a table."""

    comment: str | None
    properties: dict[str, str]
    schema: StructType


class Catalog:
    """Manages one session catalog database per layer. Use `prefix` to isolate environments.

    Tables are external: the catalog references their files but never owns or deletes them.
    """

    def __init__(self, spark: SparkSession, prefix: str = ""):
        self.spark = spark
        self.prefix = prefix

    def name(self, layer: str, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quoted(self.prefix + layer)}.{quoted(table)}"

    def create_layers(self, base_dir: str) -> None:
        """Create any missing layer databases, each with its own location under `base_dir`, and verify that all exist."""
        for layer in self.missing_layers():
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quoted(self.prefix + layer)} "
                f"COMMENT {_quote_sql_string(LAYERS[layer])} LOCATION {_quote_sql_string(f'{base_dir}/{layer}.db')}"
            )
        if missing := self.missing_layers():
            raise RuntimeError(f"The catalog lacks the layers {missing}.")

    def missing_layers(self) -> list[str]:
        """Return the layers that have no database in the catalog."""
        return [
            layer
            for layer in LAYERS
            if not self.spark.catalog.databaseExists(quoted(self.prefix + layer))
        ]

    def register(
        self,
        layer: str,
        table: str,
        location: str,
        metadata: TableMetadata,
        partitioned_by: Sequence[str] = (),
    ) -> None:
        """Register an external Parquet table. Updates are atomic unless it is partitioned or its metadata has changed.

        `partitioned_by` lists the directory partition columns, which must come last in the schema.
        """
        qualified_name = self.name(layer, table)
        if self.spark.catalog.tableExists(qualified_name):
            if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise RuntimeError(
                    f"{qualified_name} exists and is not an external table, so it is left alone."
                )
            # Recreate partitioned tables: the catalog stores per-partition locations, which SET LOCATION does not update.
            if (
                _metadata_matches(self._describe(qualified_name), metadata)
                and not partitioned_by
            ):
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {_quote_sql_string(location)}"
                )
            else:
                self.spark.sql(f"DROP TABLE {qualified_name}")
        storage_clauses = f"OPTIONS (pathGlobFilter '*.parquet', recursiveFileLookup {not partitioned_by})"
        if partitioned_by:
            storage_clauses += (
                f" PARTITIONED BY ({', '.join(map(quoted, partitioned_by))})"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({metadata.schema.toNullable().toDDL()}) USING parquet "
            f"{storage_clauses} LOCATION {_quote_sql_string(location)} {_metadata_clauses_sql(metadata)}"
        )
        if partitioned_by:
            self.spark.catalog.recoverPartitions(qualified_name)
        self.spark.catalog.refreshTable(qualified_name)

    def register_view(
        self, layer: str, view: str, table: str, condition: str, metadata: TableMetadata
    ) -> None:
        """Create or replace a filtered view over a table in the same layer, selecting the columns in `metadata`."""
        columns = ", ".join(map(quoted, metadata.schema.names))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(layer, view)} {_metadata_clauses_sql(metadata)} "
            f"AS SELECT {columns} FROM {self.name(layer, table)} WHERE {condition}"
        )

    def tables(self) -> list[tuple[str, str]]:
        """Return `(layer, name)` for every table and view across all layers."""
        layer_tables = (
            self.spark.sql(f"SHOW TABLES IN {quoted(self.prefix + layer)}").collect()
            for layer in LAYERS
        )
        return [
            (table.namespace.removeprefix(self.prefix), table.tableName)
            for tables in layer_tables
            for table in tables
            if not table.isTemporary
        ]

    def describe(self, layer: str, table: str) -> TableMetadata:
        """Read a table's comment, properties and schema from the catalog."""
        return self._describe(self.name(layer, table))

    def _describe(self, qualified_name: str) -> TableMetadata:
        property_rows = self.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
        properties = {
            key: value for key, value in property_rows if not key.startswith("option.")
        }
        return TableMetadata(
            self.spark.catalog.getTable(qualified_name).description,
            properties,
            self.spark.table(qualified_name).schema,
        )


def _metadata_matches(actual: TableMetadata, expected: TableMetadata) -> bool:
    return (
        actual.comment == expected.comment
        and actual.properties.items() >= expected.properties.items()
        and actual.schema.simpleString() == expected.schema.simpleString()
    )


def _metadata_clauses_sql(metadata: TableMetadata) -> str:
    properties_sql = ", ".join(
        f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
        for key, value in metadata.properties.items()
    )
    return f"COMMENT {_quote_sql_string(metadata.comment or '')}" + (
        f" TBLPROPERTIES ({properties_sql})" if properties_sql else ""
    )


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

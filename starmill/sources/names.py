"""The SQL names of a warehouse's tables, such as ``gold.fact_sales``, as views in Spark's catalog.

A warehouse's schemas may carry a prefix, so that several warehouses can share a catalog. A schema belongs
to the warehouse inside which it is located, and no other warehouse ever changes it.
"""

import hashlib
import logging
import re
import threading
from collections.abc import Sequence
from urllib.parse import unquote

from starmill.session import run_in_parallel
from starmill.sources.folders import Folder
from starmill.sources.layers import Layer, Snapshot

log = logging.getLogger(__name__)

PREFIX_MARKER = "prefix="

# Surrogate keys are only valid within one load, so this layer's tables are swapped atomically through one view.
STAR_LAYER, WHOLE_STAR = "gold", "_current_star"

_PREFIX_LOCK = threading.Lock()


class NameRegistry:
    """Manages the catalog views for ``layers``. Prefixes are persisted in ``folder`` for reuse in later sessions."""

    def __init__(self, folder: Folder, layers: Sequence[Layer]):
        self._spark = folder.spark
        self._folder = folder
        self._layers = {layer.name: layer for layer in layers}

    def claim(self, prefix: str | None = None) -> str:
        """Register all tables under ``prefix`` and return the prefix used.

        By default, try the persisted prefixes, then no prefix, then one derived from the warehouse path.
        """
        if prefix is not None and not re.fullmatch(r"[a-z0-9_]*", prefix):
            raise ValueError(
                "A catalog prefix consists of lower-case letters, digits and underscores."
            )
        fallback_prefix = (
            f"w{hashlib.sha256(self._folder.path.encode()).hexdigest()[:10]}_"
        )
        with _PREFIX_LOCK:
            candidates = (
                [*self._recorded(), "", fallback_prefix] if prefix is None else [prefix]
            )
            selected_prefix = next(filter(self._is_available, candidates), None)
            if selected_prefix is None:
                raise ValueError(
                    f"The schemas with the prefix '{prefix}' belong to something else."
                )
            if selected_prefix == fallback_prefix and not self._is_named(
                fallback_prefix
            ):
                log.warning(
                    "Another warehouse has the plain SQL names, so this one's begin with %s.",
                    fallback_prefix,
                )
            for name in self._layers:
                location = self._location(selected_prefix, name)
                location.make()
                escaped_path = location.path.replace("\\", "\\\\").replace("'", "\\'")
                self._spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS `{selected_prefix}{name}` LOCATION '{escaped_path}'"
                )
        run_in_parallel(
            self._spark,
            lambda layer: self._point(selected_prefix, layer),
            self._layers.values(),
        )
        return selected_prefix

    def prefix(self) -> str:
        """Return the schema prefix for this session, registering the tables first if needed."""
        for prefix in self._recorded():
            if self._is_named(prefix) and self._is_available(prefix):
                return prefix
        return self.claim()

    def follow(self, layer: Layer) -> None:
        """Refresh any registered views of ``layer`` to point to its latest load."""
        if layer.name in self._layers:
            for prefix in filter(self._is_available, self._recorded()):
                if self._is_named(prefix):
                    self._point(prefix, self._layers[layer.name])
                else:
                    self.claim(prefix)

    def _recorded(self) -> list[str]:
        return [
            name.removeprefix(PREFIX_MARKER)
            for name in self._folder.names(f"{PREFIX_MARKER}*")
        ]

    def _location(self, prefix: str, layer_name: str) -> Folder:
        return (self._folder / f"{PREFIX_MARKER}{prefix}" / layer_name).qualified()

    def _is_named(self, prefix: str) -> bool:
        return all(
            self._spark.catalog.databaseExists(prefix + name) for name in self._layers
        )

    def _is_available(self, prefix: str) -> bool:
        def owns_schema(layer: str) -> bool:
            path = (
                Folder(
                    self._spark,
                    self._spark.catalog.getDatabase(prefix + layer).locationUri,
                )
                .qualified()
                .path
            )
            return self._location(prefix, layer).path in (path, unquote(path))

        return all(
            owns_schema(layer)
            for layer in self._layers
            if self._spark.catalog.databaseExists(prefix + layer)
        )

    def _point(self, prefix: str, layer: Layer) -> None:
        schema = f"`{prefix}{layer.name}`"
        snapshot = layer.current()
        queries = {
            table: _stored_table_query(snapshot, table) for table in layer.schemas
        }

        def create_view(view: str, query: str) -> None:
            self._spark.sql(f"CREATE OR REPLACE VIEW {schema}.{view} AS {query}")

        if layer.name == STAR_LAYER:
            create_view(WHOLE_STAR, _combine_relation_queries(queries))
            missing_tables = [
                table
                for table in queries
                if not self._spark.catalog.tableExists(f"{schema}.{table}")
            ]
            queries = {
                t: f"SELECT {t}.* FROM {schema}.{WHOLE_STAR} WHERE relation = '{t}'"
                for t in missing_tables
            }
        run_in_parallel(
            self._spark, lambda view: create_view(view, queries[view]), queries
        )


def _stored_table_query(snapshot: Snapshot, table: str) -> str:
    paths = [folder.pattern.replace("`", "``") for folder in snapshot.folders(table)]
    if paths:
        return " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in paths)
    schema = snapshot.layer.schemas[table]
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return f"SELECT {', '.join(null_columns)} WHERE false"


def _combine_relation_queries(queries: dict[str, str]) -> str:
    """Union the queries, with one struct column per table. A filter on ``relation`` prunes to a single table scan."""

    def build_select(table: str) -> str:
        select_list = ", ".join(
            f"{'struct(*)' if other == table else 'NULL'} AS {other}"
            for other in queries
        )
        return f"SELECT '{table}' AS relation, {select_list} FROM ({queries[table]})"

    return " UNION ALL ".join(map(build_select, queries))

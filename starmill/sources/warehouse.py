"""The warehouse: a root folder containing the bronze, silver and gold layers and the audit log of their loads."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starmill.schemas import BRONZE, GOLD, SILVER
from starmill.sources.audit import AuditLog
from starmill.sources.folders import Folder
from starmill.sources.layers import COMMITS, Layer
from starmill.sources.names import NameRegistry
from starmill.sources.scratch import scratch_folder


class Warehouse:
    """A warehouse stored at ``root``. Without a root, it is temporary and lasts until the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.is_trial = not root
        self.root = Folder(spark, root).qualified() if root else scratch_folder(spark)
        self.audit = AuditLog(self.root / "audit")
        self.bronze = self.layer("bronze", BRONZE)
        self.silver = self.layer("silver", SILVER)
        self.gold = self.layer("gold", GOLD)
        self._names = NameRegistry(
            self.root / "catalog", [self.bronze, self.silver, self.gold]
        )

    def layer(
        self, name: str, schemas: Mapping[str, StructType] | None = None
    ) -> Layer:
        """Return a layer: a group of tables loaded together, such as a data mart or data quality results."""
        return Layer(
            name,
            self.root / name,
            schemas or {},
            self.audit,
            lambda layer: self._names.follow(layer),
        )

    def create(self) -> None:
        """Create any missing bronze, silver or gold layer with empty, typed tables."""
        for layer in (self.bronze, self.silver, self.gold):
            layer.create()

    def exists(self) -> bool:
        """Return whether the bronze, silver or gold layer has been created or loaded."""
        return bool(self.root.names(f"{{bronze,silver,gold}}/{COMMITS}"))

    def register(self, prefix: str | None = None) -> str:
        """Name the tables in Spark's catalog, as ``gold.fact_sales`` and so on. The names follow every later load.

        ``prefix`` goes before each schema name. By default the first warehouse in a catalog has none, and
        any other gets one of its own. Names are never taken from another warehouse. Returns the prefix.
        """
        self.create()
        return self._names.claim(prefix)

    def sql_prefix(self) -> str:
        """Return the prefix of the ``bronze``, ``silver`` and ``gold`` schemas, registering the views if needed."""
        return self._names.prefix()

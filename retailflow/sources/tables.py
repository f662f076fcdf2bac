"""Reading the retail tables.

``RetailTables`` reads each table of a folder with its declared schema, so a
file whose columns drift fails loudly instead of being silently re-typed.
Reads are lazy: a report that needs two columns of ``order_items`` makes the
Parquet scan read only those two columns, and its filters reach the scan.

The raw export repeats some rows. Every table with a key promises that rows
sharing the key are exact copies, so de-duplicating a projection that keeps
the key is the same as de-duplicating whole rows, and much cheaper to
shuffle. ``unique`` does exactly that. Tables already cleaned and published
to a catalog database (``RetailTables.from_database``) are read as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import model

# Tables whose key is what later joins use (orders meet lines on the order
# id). Order lines are joined on their order id, not their own key, so they
# are de-duplicated whole, which also lets a report that uses them twice
# share one de-duplication.
_JOINED_ON_KEY = {"retail_orders"}

# Column types an aggregation buffer holds in place, so ``max`` on them stays
# a hash aggregation.
_FIXED_WIDTH = (
    T.LongType, T.IntegerType, T.DecimalType, T.DateType, T.TimestampNTZType, T.TimestampType,
    T.BooleanType, T.DoubleType,
)


def table_path(folder: str, name: str) -> str:
    """Location of one table in a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    return spark.read.schema(model.SCHEMAS[name]).parquet(table_path(folder, name))


class RetailTables:
    """The retail tables of one folder (or one catalog database), read on demand.

    A folder holds the raw export as ``<name>.parquet``. A database holds
    tables already cleaned by ``plans.exports.publish_retail_tables``: exact
    repeats removed and the large tables bucketed by order or customer id,
    so reports skip de-duplication and join or group on those ids without a
    shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        database: str | None = None,
        deduplicated: bool = False,
    ):
        if (folder is None) == (database is None):
            raise ValueError("give either a folder or a database")
        self.spark = spark
        self.folder = folder
        self.database = database
        self.deduplicated = deduplicated
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> RetailTables:
        """Tables published (cleaned and bucketed) into a catalog database."""
        return cls(spark, database=database, deduplicated=True)

    def raw(self, name: str) -> DataFrame:
        """The table as stored, in its declared column order."""
        if name not in self._cache:
            if self.database:
                stored = self.spark.table(f"`{self.database}`.`{name}`")
                self._cache[name] = stored.select(*model.SCHEMAS[name].fieldNames())
            else:
                self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def unique(self, name: str, *columns: str) -> DataFrame:
        """Distinct rows of ``name`` projected on ``columns``.

        The projection must keep the table key, which makes this equal to
        de-duplicating whole rows first while shuffling fewer columns.
        Partial aggregation removes copies inside each task before the
        shuffle, so even one row repeated a billion times costs one row per
        task on the wire. Tables that are already de-duplicated are only
        projected.
        """
        key = model.KEYS[name]
        cols = list(columns) if columns else list(model.SCHEMAS[name].fieldNames())
        if key not in cols:
            raise ValueError(f"projection of {name} must keep its key {key}")
        projected = self.raw(name).select(*cols)
        if self.deduplicated:
            return projected
        others = [c for c in cols if c != key]
        types = {f.name: f.dataType for f in model.SCHEMAS[name].fields}
        if name in _JOINED_ON_KEY and others and all(isinstance(types[c], _FIXED_WIDTH) for c in others):
            # Copies agree on every column, so the maximum of each column is
            # the row itself. Grouping on the key alone leaves the result
            # partitioned by the key, which later joins on it reuse.
            return projected.groupBy(key).agg(*[F.max(c).alias(c) for c in others]).select(*cols)
        return projected.distinct()

    # Short names for the tables reports use most.
    def orders(self, *columns: str) -> DataFrame:
        return self.unique("retail_orders", *columns)

    def items(self, *columns: str) -> DataFrame:
        return self.unique("order_items", *columns)

    def customers(self, *columns: str) -> DataFrame:
        return self.unique("customers", *columns)

    def products(self, *columns: str) -> DataFrame:
        # The catalogue has one row per product id; no de-duplication needed.
        return self.raw("products").select(*(columns or model.PRODUCTS.fieldNames()))

    def categories(self, *columns: str) -> DataFrame:
        return self.raw("categories").select(*(columns or model.CATEGORIES.fieldNames()))

    def departments(self, *columns: str) -> DataFrame:
        return self.raw("departments").select(*(columns or model.DEPARTMENTS.fieldNames()))

    def lines(self) -> DataFrame:
        return self.raw("order_item_lines")


def tables(spark: SparkSession, source: str | RetailTables) -> RetailTables:
    """The tables of a folder; a ``RetailTables`` (for example a database) is used as it is."""
    if isinstance(source, RetailTables):
        return source
    return RetailTables(spark, source)

"""Reading the ledger: Parquet, CSV or a partitioned JDBC source, with declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import COPY_KEYS, DEFAULTS, INVOICE_CHANGES, LEDGER_SCHEMAS


@dataclass(frozen=True)
class Ledger:
    """The four ledger tables as lazy DataFrames, as the source holds them."""

    clients: DataFrame
    projects: DataFrame
    invoices: DataFrame
    work: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "client_accounts": self.clients,
            "projects": self.projects,
            "invoices": self.invoices,
            "unbilled_work": self.work,
        }


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table``.

    Columns present in ``df`` are cast to their declared type (text that does
    not parse becomes NULL); declared columns absent from ``df`` are added with
    their default, or NULL. Columns outside the schema are dropped.
    """
    schema = LEDGER_SCHEMAS[table]
    defaults = DEFAULTS.get(table, {})
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            cols.append(F.lit(value).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def copies_once(df: DataFrame, table: str) -> DataFrame:
    """Keep one copy of rows delivered more than once.

    In a ledger export, rows that share the table's key are exact copies, so
    one row per key is one copy of each set of identical rows. Deduplicating
    on the key (rather than on every column) lets the optimizer prune the
    columns a query does not use, and shuffles on a key with no hot values.
    """
    return df.dropDuplicates([COPY_KEYS[table]])


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{table}.{fmt}")


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
               options: dict | None = None, fill_missing: bool = True) -> DataFrame:
    """Read one ledger table from a file or folder with its declared schema.

    With ``fill_missing`` the source's own columns are looked up first (for
    Parquet this reads file footers in a small job), so that declared columns
    the source lacks get their defaults. Without it, Parquet is read straight
    with the declared schema, which starts no job while the plan is built;
    use that for a ledger that is already conformed.
    """
    reader = spark.read.options(**(options or {}))
    if fmt == "parquet" and not fill_missing:
        return reader.schema(LEDGER_SCHEMAS[table]).parquet(path)
    if fmt == "parquet":
        raw = reader.parquet(path)
    elif fmt == "csv":
        raw = reader.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    else:
        raw = reader.format(fmt).load(path)
    return conform(raw, table)


def read_jdbc(spark: SparkSession, url: str, table: str, dbtable: str | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 1,
              properties: dict | None = None) -> DataFrame:
    """Read one ledger table from a database, split into ranges of its key.

    ``partition_column`` defaults to the table's key, so ``num_partitions``
    tasks each read one key range in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable or table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if num_partitions > 1:
        reader = (reader.option("partitionColumn", partition_column or COPY_KEYS[table])
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return conform(reader.load(), table)


def load_ledger(spark: SparkSession, root: str, fmt: str = "parquet", fill_missing: bool = False) -> Ledger:
    """Read the four ledger tables stored as ``{root}/{table}.{fmt}`` with their declared schemas.

    Set ``fill_missing`` for raw exports that may lack optional columns.
    """
    t = {name: read_table(spark, table_path(root, name, fmt), name, fmt, fill_missing=fill_missing)
         for name in LEDGER_SCHEMAS}
    return Ledger(t["client_accounts"], t["projects"], t["invoices"], t["unbilled_work"])


def read_invoice_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read the invoice change feed as a batch table."""
    return spark.read.schema(INVOICE_CHANGES).parquet(path)

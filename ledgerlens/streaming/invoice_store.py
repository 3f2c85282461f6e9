"""A stored invoice table that takes change batches without being rewritten as a whole.

Invoices lie in buckets by their id. A run merges only the buckets of invoices whose state can have changed,
and writes them to a new folder. It then writes a version: the folder of every bucket, and the last part of the
change log that it covers. Readers follow the latest whole version, so a stop at any point leaves the table as
it was, and the next run does the missing work again.
"""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.policy import EXTRACT_DATE
from ledgerlens.sources.schemas import LEDGER_SCHEMAS
from ledgerlens.streaming.admission import MERGED_COLUMNS, log_path, merge_changes, read_log

VERSION = "version long, bucket int, folder string, last_epoch long"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.hash("invoice_id"), F.lit(buckets)).alias("bucket")


def current_version(spark: SparkSession, store: str) -> DataFrame | None:
    """One row for each bucket of the latest version, or None before the first one."""
    versions = os.path.join(store, "versions")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(versions)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    rows = spark.read.schema(VERSION).parquet(versions)
    return rows.filter(F.col("version") == rows.agg(F.max("version")).scalar())


def read_invoices(spark: SparkSession, store: str, only: set[int] | None = None) -> DataFrame:
    """The stored invoices as of the latest version; only those of some buckets if given."""
    fields = LEDGER_SCHEMAS["invoices"]
    empty = spark.createDataFrame([], fields).select(*MERGED_COLUMNS)
    version = current_version(spark, store)
    folders = [r["folder"] for r in version.collect() if r["folder"] and (only is None or r["bucket"] in only)] if version else []
    return spark.read.schema(empty.schema).parquet(*folders) if folders else empty


def apply_changes(spark: SparkSession, invoices: DataFrame, projects: DataFrame, state_dir: str, store: str,
                  as_of: date = EXTRACT_DATE, buckets: int = 64) -> set[int]:
    """Bring the store up to date with the change log of ``state_dir``; returns the buckets that were rewritten.

    ``invoices`` is the table before any change. A late row can turn its whole batch down, so every invoice
    that a batch with new rows names is merged again from all of its batches.
    """
    epochs = spark.read.parquet(log_path(state_dir)).select("epoch", "batch_id")
    last = epochs.agg(F.coalesce(F.max("epoch"), F.lit(-1))).first()[0]  # an arrival may be empty
    log, before = read_log(spark, state_dir), current_version(spark, store)
    known = {r["bucket"]: r for r in before.collect()} if before else {}
    version, covered = (next(iter(known.values()))[c] for c in ("version", "last_epoch")) if known else (0, -1)
    if known:
        buckets = len(known)
        fresh = epochs.filter(F.col("epoch") > covered).select("batch_id").distinct()
        named = log.join(fresh, "batch_id", "left_semi").select("invoice_id").distinct()
        touched = {r[0] for r in named.select(_bucket(buckets)).distinct().collect()}
        merged = (read_invoices(spark, store, touched).join(named, "invoice_id", "left_anti")
                  .unionByName(merge_changes(invoices, log, projects, as_of, only_ids=named)))
    else:
        touched, merged = set(range(buckets)), merge_changes(invoices, log, projects, as_of)
    if not touched:
        return touched
    out = os.path.join(store, "buckets", uuid.uuid4().hex)
    merged.select(*MERGED_COLUMNS, _bucket(buckets)).write.partitionBy("bucket").parquet(out)
    full = {r[0] for r in spark.read.parquet(out).select("bucket").distinct().collect()}
    rows = [(version + 1, b, (os.path.join(out, f"bucket={b}") if b in full else None) if b in touched else known[b]["folder"], last)
            for b in range(buckets)]
    spark.createDataFrame(rows, VERSION).coalesce(1).write.mode("append").parquet(os.path.join(store, "versions"))
    return touched

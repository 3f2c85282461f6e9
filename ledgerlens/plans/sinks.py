"""Writers of the stamped report outputs.

Every writer creates a new folder named with the run stamp and refuses to
write into an existing one, so a run never overwrites its input or an earlier
run. Row counts are taken while writing, through observed metrics, instead of
by reading the output again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stamped(prefix: str, stamp: str) -> str:
    """Output name ``{prefix}_{stamp}``; ``stamp`` is the run time as ``yyyyMMdd_HHmm``."""
    return f"{prefix}_{stamp}"


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> int:
    """Write ``df`` to a new folder and return the number of rows written."""
    obs = Observation()
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
     .format(fmt).options(**(options or {})).save(path))
    return int(obs.get["rows"])


# Text is written exactly: surrounding white space is kept, an empty string is
# written quoted ("") and NULL as an empty field, so the two read back apart.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_ar_snapshot(cleaned: DataFrame, out_root: str, stamp: str) -> str:
    """All cleaned invoices as CSV with a header under ``AR_Snapshot_{stamp}``; returns the folder."""
    path = os.path.join(out_root, stamped("AR_Snapshot", stamp))
    cleaned.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot written by :func:`write_ar_snapshot` back with its header.

    An unquoted empty field is NULL; a quoted one is the empty string. The
    NULL marker is set to a NUL character so that quoted empty strings are
    not turned into NULL.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("enforceSchema", False)
            .option("emptyValue", "").option("nullValue", "\u0000").csv(path))


def write_parts(spark: SparkSession, parts: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> DataFrame:
    """Write each named part as its own dataset under ``folder``; returns (part, rows_written)."""
    rows = []
    for name, df in parts.items():
        rows.append((name, write_counted(df, os.path.join(folder, name.replace(" ", "_")), fmt)))
    return spark.createDataFrame(rows, "part string, rows_written bigint")


def write_risk_report(spark: SparkSession, grades: DataFrame, distribution: DataFrame, top_risks: DataFrame,
                      out_root: str, stamp: str) -> DataFrame:
    """Client grades, grade distribution and top risk projects under ``Risk_Report_{stamp}``."""
    folder = os.path.join(out_root, stamped("Risk_Report", stamp))
    return write_parts(spark, {"Client Grades": grades, "Distribution": distribution, "Top Risks": top_risks}, folder)


def write_wip_report(spark: SparkSession, by_project: DataFrame, stale: DataFrame, out_root: str,
                     stamp: str) -> DataFrame:
    """Work value per project and stale projects under ``WIP_Report_{stamp}``."""
    folder = os.path.join(out_root, stamped("WIP_Report", stamp))
    return write_parts(spark, {"WIP Summary": by_project, "Stale WIP": stale}, folder)


def write_executive_summary(lines: DataFrame, out_root: str, stamp: str) -> str:
    """The summary lines as one UTF-8 text file in line order under ``Executive_Summary_{stamp}``.

    The summary has a fixed number of lines (13 metrics and 3 titles), so
    gathering it into one partition is bounded.
    """
    path = os.path.join(out_root, stamped("Executive_Summary", stamp))
    (lines.repartition(1).sortWithinPartitions("line_no").select("text")
     .write.mode("errorifexists").option("encoding", "UTF-8").text(path))
    return path

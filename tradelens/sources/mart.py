"""Publishing the mart: versioned Parquet tables in the cluster's shared folder.

Published tables go under the folder the cluster names in ``spark.checkpoint.dir`` (the
shared, fault-tolerant location every executor can reach), else under the SQL warehouse
folder.  Each publication writes a complete new version of a table next to the earlier
ones and never deletes files; the table's content is its latest version, so a rerun after
a stop part-way leaves the same current table as an uninterrupted run.  Reading a
published table back also cuts the lineage of the plan that built it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ISRAEL_TZ = "Asia/Jerusalem"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for published tables: spark.checkpoint.dir, else the warehouse folder."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir")
    return value.rstrip("/")


def mart_folder(spark: SparkSession, base: str, out: str | None = None) -> str:
    """Folder of the mart built from the extract at ``base``; one folder per extract."""
    if out:
        return out.rstrip("/")
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/tradelens_mart/{tag}"


def query_folder(spark: SparkSession, base: str, out: str | None = None) -> str:
    """Folder of tables that single queries publish, apart from the mart's stamped tables."""
    return out.rstrip("/") if out else f"{mart_folder(spark, base)}_queries"


def new_version() -> str:
    """A version folder name that sorts by creation time and never repeats."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, folder: str, name: str, version: str | None = None) -> DataFrame:
    """Write ``df`` as a new complete version of table ``name`` and return it as read back.

    Each write goes to its own ``folder/name/version=...`` folder, which must not exist yet,
    so publishing never deletes anything; the table's current content is its latest complete
    version (``read_published``).  A write stopped part-way leaves only Spark's hidden
    temporary files, which readers skip, and a rerun simply adds a complete version.
    """
    path = f"{folder}/{name}/version={version or new_version()}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def complete_versions(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Folders of the versions of a table that were written to the end, oldest first."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/version=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(str(f.getPath().getParent()) for f in found or [])


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The current content of a published table: its latest complete version."""
    return spark.read.parquet(complete_versions(spark, folder, name)[-1])


def point_to_latest(spark: SparkSession, folder: str, names: list[str], database: str) -> None:
    """Let ``database.name`` read the latest complete version of each table in ``folder``.

    The name moves from one version to the next in a single step of the catalog, so a reader sees
    the whole table before or after a refresh, never both or a part.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{complete_versions(spark, folder, name)[-1]}`")


def naive_utc(loaded_at: dt.datetime) -> dt.datetime:
    """A timezone-aware instant as naive UTC; a naive value is taken as UTC already."""
    if loaded_at.tzinfo is not None:
        loaded_at = loaded_at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return loaded_at


def stamp_column(loaded_at: dt.datetime):
    """The Israel local wall time of a UTC instant, as timestamp_ntz (independent of the session zone)."""
    utc = F.lit(naive_utc(loaded_at).isoformat(sep=" ")).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(ISRAEL_TZ), utc)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read from there.

    Used for intermediate frames that several branches of one plan read, and where a step must see
    the same rows twice: they are computed once, later filters and projections reach the scan,
    and a lost executor recomputes from the files, not from the raw extract.
    """
    path = f"{shared_folder(df.sparkSession)}/tradelens_steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

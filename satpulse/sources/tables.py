"""Readers and writers for telemetry tables and marts.

Every reader declares its schema, so a job never depends on what a file
footer happens to say, and column pruning reaches the Parquet scan.
Paths may be any Hadoop URI (``file:``, ``hdfs:``, ``s3a:`` ...); object
store credentials belong to the session configuration.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from satpulse.functions import schema

RAW_TABLE = "telemetry_raw"
LINES_TABLE = "telemetry_lines"
TEMPERATURE_TABLE = "temperature_hourly"
SPEED_TABLE = "speed_quarter_hourly"
OUTBOX_TABLE = "alert_outbox"


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Raw telemetry Parquet with the declared nested schema."""
    return spark.read.schema(schema.RAW).parquet(path)


def read_raw_json(spark: SparkSession, path: str) -> DataFrame:
    """Raw telemetry records stored as JSON lines, with the declared schema."""
    return spark.read.schema(schema.RAW).json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON-lines text, one row per line with its file and line number."""
    return spark.read.schema(schema.LINES).parquet(path)


def read_temperature_mart(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.TEMPERATURE_MART).parquet(path)


def read_speed_mart(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.SPEED_MART).parquet(path)


def read_altitude_mart(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.ALTITUDE_MART).parquet(path)


def read_alert_outbox(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.ALERT_OUTBOX).parquet(path)


def read_canonical(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.CANONICAL).parquet(path)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables, checkpoints and job outputs.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``setCheckpointDir``).  A cluster has to name it.  On a single machine a
    ``satpulse-checkpoints`` folder under the session's warehouse directory is
    used where neither is set; it is then also made the session's checkpoint
    folder, so ``DataFrame.checkpoint`` works.
    """
    context = spark.sparkContext
    found = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found and not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not found:
        found = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/satpulse-checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(found)
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder under the shared folder and read it back.

    For large intermediates read several times: the table is compressed and
    columnar, so each reader scans only the columns it needs, and it
    survives the loss of any executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_by_file(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Read a Parquet table with a task of its own for each file, where small files otherwise share tasks.

    For jobs that keep all rows of a task in memory: files of limited length
    then limit what a task holds, however large the table is.  The settings
    for it are made in a session of their own.
    """
    session = spark.newSession()
    # Counting each file as a full task's share keeps a second one out.
    session.conf.set("spark.sql.files.openCostInBytes", session.conf.get("spark.sql.files.maxPartitionBytes"))
    return session.read.schema(columns).parquet(path)

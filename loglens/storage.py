"""Where jobs keep intermediate and output tables.

Jobs cut long lineages with reliable checkpoints and keep their stored tables
under the folder named by ``spark.checkpoint.dir``, which on a cluster must
be shared storage. Only a local-mode session without that setting gets a
fresh temporary folder.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    Raises on a cluster session where the setting is missing, because a
    machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loglens-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the stored copy.

    Used for small derived tables (such as parsed IP networks) that feed
    several joins: later plans start from a plain scan instead of re-deriving
    and re-optimizing the same expressions, and a lost executor doesn't force
    recomputation from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run's stored tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, table_dir: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Make ``df`` the content of the table at ``table_dir``, in place of what it held.

    The rows are written as a new version; then one row added to the table's ledger
    makes it the current one. A run that fails leaves the old content, and readers never
    see a mixture. Older versions stay on storage.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex[:12]
    df.write.partitionBy(*partition_by).parquet(f"{table_dir}/versions/{version}")
    number = F.lit(len(_ledger(spark, table_dir)) + 1).alias("number")
    columns = [number, F.lit(version).alias("version"), F.lit(df.schema.json()).alias("schema")]
    spark.range(1).select(*columns).coalesce(1).write.mode("append").parquet(f"{table_dir}/ledger")
    return read_published(spark, table_dir)


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current content of a table written by :func:`publish`."""
    current = max(_ledger(spark, table_dir))
    return spark.read.schema(T.StructType.fromJson(json.loads(current.schema))).parquet(f"{table_dir}/versions/{current.version}")


def _ledger(spark: SparkSession, table_dir: str) -> list[Row]:
    """One row per published version."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/ledger")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return []
    return spark.read.schema("number int, version string, schema string").parquet(f"{table_dir}/ledger").collect()

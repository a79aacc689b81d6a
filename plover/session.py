"""Session helpers: the shared work folder and lineage cuts.

Iterative jobs (graph rounds, pointer jumping) cut their lineage with
reliable ``DataFrame.checkpoint()``, and jobs that stage data write it under
the folder that ``spark.checkpoint.dir`` names, or else the one given to
``SparkContext.setCheckpointDir``.  It must be shared storage on a cluster.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for ``checkpoint()``."""
    context = spark.sparkContext
    path = spark.conf.get(_CONF, None) or context.getCheckpointDir()
    if not path:
        raise RuntimeError(f"set {_CONF} to a folder that all executors share; this job stages data there")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder name under the work folder for one job run."""
    return os.path.join(work_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder so that lost executors
    recompute from there, and later plans do not grow with each round."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Another session with the settings of ``spark``, except for ``settings``; ``spark`` itself stays as it is."""
    other = spark.newSession()
    for key, value in (spark.conf.getAll | settings).items():
        if spark.conf.isModifiable(key):
            other.conf.set(key, value)
    return other


def cluster_settings(input_bytes: int, total_cores: int,
                     partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for a job over ``input_bytes`` of Parquet.

    Scan splits and shuffle partitions aim at ``partition_bytes`` each (a few
    hundred MB fits an executor core's memory share), never fewer than two
    waves of tasks; adaptive execution then coalesces small partitions and
    splits skewed ones at run time.  Pass the result to the session builder;
    the library itself never changes a running session's settings.
    """
    shuffle = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.session.timeZone": "UTC",
    }

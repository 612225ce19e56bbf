"""Session helpers: a configured SparkSession and a shared working folder.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage (HDFS, an object store) so that any executor can read what another
wrote, and so that a lost executor does not lose data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class NotConvergedError(RuntimeError):
    """An iterative job used up its iterations before its result was stable."""


def build_session(app_name: str = "logtide", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as named in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder so jobs "
        "can checkpoint and stage tables that survive executor loss")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, without its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def written_once(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``df`` computed once, stored as Parquet in the shared folder (in folders by a column, if named) and read back."""
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def marked(spark: SparkSession, path: str) -> bool:
    """Whether :func:`set_mark` left a mark at ``path``."""
    system, path = _file(spark, path)
    return system.exists(path)


def set_mark(spark: SparkSession, path: str) -> None:
    """Leave an empty file that says that a step of a job is complete."""
    system, path = _file(spark, path)
    system.create(path).close()


def spread(df: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Spread a narrow scan over the cluster before CPU-heavy parsing.

    For direct file scans only: counting the partitions of anything else would
    run the shuffles below it.

    A scan of a few large row groups can yield so few partitions that most
    cores sit idle while lines are parsed.  When the scan would keep less
    than ``min_share`` of the cores busy, it is redistributed round-robin
    over all of them.  Any wider scan (every large input) is returned as it
    is, so no shuffle is added where the scan itself is parallel.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores * min_share:
        return df.repartition(cores)
    return df

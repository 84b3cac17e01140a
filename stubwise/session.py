"""Spark session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def build_session(master: str | None = None, app_name: str = "stubwise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session configured the way the jobs expect.

    Timestamps are handled in UTC, adaptive execution is on so that shuffle
    partition counts and skewed joins are re-planned at run time, and the web
    UI is off because batch jobs do not need it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Parse batches carry whole files; bound them by bytes, not only by rows.
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package() -> None:
    """Send this package's code with Python tasks instead of requiring it to
    be installed on every worker (it still may be, e.g. via ``--py-files``)."""
    import stubwise
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(stubwise)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def scratch_root(spark: SparkSession) -> str:
    """Where intermediate tables go: the shared checkpoint folder, or else a
    folder inside the session's warehouse directory."""
    root = checkpoint_dir(spark)
    if root is None:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stubwise_scratch"
    return root


def materialize(df: DataFrame, **metrics: Column) -> DataFrame | tuple[DataFrame, dict]:
    """Cut the lineage of an intermediate result that is reused or iterated.

    The rows are written as a Parquet table to a new folder under
    :func:`scratch_root` and read back, so a lost executor cannot lose them
    and iterative loops keep short plans (a loop state referenced twice per
    step would otherwise grow the plan exponentially); one job does it.

    ``metrics`` (name -> aggregate column) are computed by the same job with
    ``DataFrame.observe``; when given, ``(frame, values)`` is returned.
    """
    spark = df.sparkSession
    obs = None
    if metrics:
        obs = Observation()
        df = df.observe(obs, *[c.alias(n) for n, c in metrics.items()])
    path = f"{scratch_root(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    out = spark.read.parquet(path)
    if obs is None:
        return out
    return out, obs.get


class LoopState:
    """State of an iterative job.  Every step is materialized: loop states are
    referenced several times per step, so an unmaterialized chain would grow
    the plan exponentially, and a lost executor must not lose finished
    steps."""

    def keep(self, df: DataFrame, **metrics: Column):
        """Materialize a step; with ``metrics`` return (frame, values)."""
        return materialize(df, **metrics)

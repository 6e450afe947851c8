"""Helpers for Spark session configuration and job parallelism."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "linkvox",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs do not require these settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def default_task_count(spark: SparkSession) -> int:
    """Return the task count for compute-heavy steps, where input size is a poor estimate of the work."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a file scan has at least one partition per core before expensive per-row processing."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent iterative jobs concurrently to use cores that would otherwise be idle between stages."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [
            future.result()
            for future in [
                pool.submit(inheritable_thread_target(spark)(job)) for job in jobs
            ]
        ]


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` and apply `settings` to the clone, leaving the caller's configuration unchanged."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def build_iteration_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Build a session for iterative jobs that repeatedly join on the same keys.

    Adaptive query execution hides a checkpoint's partitioning, so every iteration would reshuffle its
    state. In this session, all shuffles use `num_partitions` and checkpoints preserve their partitioning.
    Shuffle files are cleaned up as soon as their job ends, so they do not accumulate across iterations.
    """
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        # Let identical stages in a plan share generated code, so it is compiled only once.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return clone_session(spark, settings)


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a batch or streaming DataFrame to `session`, so it is planned with that session's settings."""
    if df.sparkSession is session:
        return df
    dataset_class = session._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(
            session._jsparkSession, df._jdf.queryExecution().analyzed()
        ),
        session,
    )

"""A Spark session tuned for this library. Every job also runs with Spark's default settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Checkpoints are written with this serializer and cleaned up once they are unreferenced.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations and micro-batches repeat the same plans, so let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression triples the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Clean up shuffle files during iterative training, since later iterations never reuse them.
PASS_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` extend and override the recommended settings.

    If ``master`` is omitted, Spark takes it from ``spark-submit`` or runs in local mode.
    """
    builder = SparkSession.builder.appName("topicsieve")
    builder = builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [
        key for key, value in settings.items() if original_values[key] != value
    ]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if original_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_values[key])

"""SparkSession builders with tuned defaults. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# The JVM won't JIT-compile methods over this size, so wide stages run faster as smaller methods.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **CODEGEN_SETTINGS,
    # Reuse compiled code when jobs and stream restarts run the same query plans.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to (original value, active override values).
_overrides: dict[tuple[object, str], tuple[str, list[str]]] = {}
_overrides_lock = Lock()


def cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session whose master, memory and shuffle partitions come from ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyward")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None, memory: str = "8g"
) -> SparkSession:
    """Return a local session with shuffles and file splits sized for ``cores`` threads."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        # Even a small shuffle can write a hundred output partitions, which is slow in one task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    return cluster_session({**local_settings, **(settings or {})})


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block.

    Blocks may overlap across threads. A setting is restored when its last override exits.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_conf(spark, name, value))
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    key = spark._jsparkSession, name
    with _overrides_lock:
        current_value = spark.conf.get(name)
        spark.conf.set(name, value)
        original_value, active_values = _overrides.setdefault(key, (current_value, []))
        active_values.append(value)
    try:
        yield
    finally:
        with _overrides_lock:
            active_values.remove(value)
            if not active_values:
                del _overrides[key]
            spark.conf.set(name, active_values[-1] if active_values else original_value)

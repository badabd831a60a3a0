"""Spark session configuration and shared execution helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType

from tickloom.functions.expressions import typed_literal

T = TypeVar("T")

REQUIRED_SETTINGS = {
    # Use UTC for timestamps without a time zone and for day and hour boundaries.
    "spark.sql.session.timeZone": "UTC",
    # Parquet has no usable statistics for the default INT96 type, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Writes rely on AQE to coalesce a period's small shuffle partitions and split skewed ones.
    "spark.sql.adaptive.enabled": "true",
}
MAX_CONCURRENT_JOBS = 16


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correctness, plus two performance defaults unless they are already set.

    Also called when a `Store` is opened.
    """
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    performance_defaults = {
        # A wide model can generate a method too large to JIT-compile; skip whole-stage codegen for those stages.
        "spark.sql.codegen.hugeMethodLimit": 8000,
        # Run partition discovery with one task per core instead of one per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism(spark),
    }
    for key, value in performance_defaults.items():
        spark.conf.set(key, spark.conf.get(key, str(value)))
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the value set by `spark-submit`."""
    defaults = {
        "spark.ui.enabled": "false",
        # Recording the call site of every column expression makes a wide model slow to plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A feed with many tables generates more classes per micro-batch than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName("tickloom").config(
        map={**defaults, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def parallelism(spark: SparkSession) -> int:
    """Return the minimum number of tasks a stage should have."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer. Larger inputs are not shuffled."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(n_cores) if scan.rdd.getNumPartitions() < n_cores else scan


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small metadata DataFrame as a literal in the query plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    values = [dict(zip(schema.names, row)) for row in rows]
    literal = typed_literal(values, f"array<{schema.simpleString()}>")
    return (
        spark.range(1, numPartitions=1)
        .filter(lit(bool(values)))
        .select(inline(literal))
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect metadata such as names and types to the driver, raising instead of truncating above `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return collected


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lineage is preserved, so blocks on a lost executor can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""SparkSession creation and concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the number of dogs, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # One micro-batch generates about 100 classes, which fills the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, and cleaning many fields at once nears the limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The jobs do not require this tuning.

    If ``master`` is omitted, ``spark-submit`` sets it. Only ``conf`` overrides the defaults above.
    """
    builder = SparkSession.builder.appName("trackform").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T], max_workers: int
) -> list[R]:
    """Apply ``func`` to each item using up to ``max_workers`` threads.

    The first failure in input order is re-raised and cancels any pending tasks.
    """

    def submit(item: T):
        return pool.submit(inheritable_thread_target(spark)(func), item)

    with ThreadPoolExecutor(max_workers) as pool:
        try:
            return [future.result() for future in list(map(submit, items))]
        finally:
            pool.shutdown(cancel_futures=True)

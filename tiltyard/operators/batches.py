"""Configure the size of the Arrow batches sent to Python workers."""

from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 3 MB, unless the session already configures a size.

    Each batch is held off-heap in both the JVM and the Python worker, and neither releases that memory immediately.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "3m")

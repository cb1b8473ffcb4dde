"""Helpers to limit Python and native memory usage, which comes on top of Spark's JVM heaps."""

from __future__ import annotations

from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

BATCH_BYTES = 1 << 23

_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the user has set a limit.

    Spark's default suits short rows. With documents, each task would buffer several copies of tens
    of megabytes. The setting is not restored, because a plan may run long after it was built.
    """
    if spark.conf.get(_BATCH_LIMIT_CONF, None) is None:
        spark.conf.set(_BATCH_LIMIT_CONF, str(BATCH_BYTES))


def release_memory() -> None:
    """Return freed memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def release_session_memory(spark: SparkSession) -> None:
    """Return freed memory to the OS on the driver, in both Python and the JVM.

    After many different plans, the C allocator retains a lot of memory that the JVM has freed. This
    is equivalent to `jcmd <pid> System.trim_native_heap`, and skipped on JVMs without that command.
    """
    release_memory()
    jvm = spark._jvm
    # The MBean server's implementation class is not public, so call it through its interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    with suppress(Py4JJavaError):
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        invoke_method.invoke(mbean_server, arguments)

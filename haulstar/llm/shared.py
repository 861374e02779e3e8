"""Objects that every Python worker gets once and keeps from task to task."""

from __future__ import annotations

from typing import Any

from pyspark import cloudpickle
from pyspark.core.broadcast import Broadcast
from pyspark.sql import SparkSession


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object together with the code of its class. Callers bound its size."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def held(shared: Broadcast) -> Any:
    """The object, unpacked on a worker's first use; a reused worker keeps it, with all that it has since remembered."""
    if not hasattr(shared, "unpacked"):
        shared.unpacked = cloudpickle.loads(shared.value)
    return shared.unpacked

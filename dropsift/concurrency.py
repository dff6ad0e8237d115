"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently and return their results in order. A failure is raised only after all finish.

    Concurrency lets one action use the cores left idle while another waits on its straggler tasks.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

"""Run independent Spark jobs side by side from the driver.

Landing or writing several tables are independent jobs; submitting them
from a few driver threads lets the scheduler run their tasks together
instead of leaving executors idle between small jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def run_all(tasks: Sequence[Callable[[], T]], max_jobs: int = MAX_CONCURRENT_JOBS) -> list[T]:
    """Run each task (a function submitting Spark jobs) and return results in order.

    The first failure is raised after all tasks have finished.
    """
    if len(tasks) <= 1 or max_jobs <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]

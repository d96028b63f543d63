"""Run independent Spark jobs at the same time from driver threads.

Spark accepts jobs from several threads of one session and schedules their
tasks together, so small tables written side by side do not leave executors
idle while one job finishes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar

T = TypeVar("T")


def run_together(tasks: Sequence[Callable[[], T]], max_workers: int = 8) -> list[T]:
    """Run the tasks concurrently and return their results in task order.

    Tasks start in order.  As soon as one fails, tasks not yet started are
    cancelled; running ones finish, and the error of the first failing task
    in task order is raised.
    """
    if len(tasks) <= 1 or max_workers <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        wait(futures, return_when=FIRST_EXCEPTION)
        if any(f.done() and not f.cancelled() and f.exception() is not None for f in futures):
            for f in futures:
                f.cancel()
        wait(futures)
    for f in futures:
        if not f.cancelled() and f.exception() is not None:
            raise f.exception()
    return [f.result() for f in futures]

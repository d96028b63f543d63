"""Concurrent task runner: order of results, first error, cancellation."""

from __future__ import annotations

import threading
import time

import pytest

from cadastra.plans.concurrent import run_together


def test_results_in_task_order():
    def task(i):
        return lambda: (time.sleep(0.01 * (5 - i)), i)[1]
    assert run_together([task(i) for i in range(5)], max_workers=3) == list(range(5))


def test_first_error_in_task_order_and_later_tasks_cancelled():
    started = []
    lock = threading.Lock()

    def task(i):
        def run():
            with lock:
                started.append(i)
            if i in (1, 2):
                time.sleep(0.05 * (3 - i))
                raise ValueError(f"task {i}")
            time.sleep(0.2)
            return i
        return run

    with pytest.raises(ValueError, match="task 1"):
        run_together([task(i) for i in range(8)], max_workers=3)
    assert max(started) < 7

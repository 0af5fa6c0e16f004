"""Scheduling for recurring batch jobs."""

from collections.abc import Callable, Iterator
from datetime import timedelta
from time import monotonic, sleep
from typing import TypeVar

Result = TypeVar("Result")


def run_periodically(
    action: Callable[[], Result], interval: timedelta
) -> Iterator[Result]:
    """Run `action` once per interval indefinitely, yielding each result. An overrun delays the next run."""
    while True:
        next_run_at = monotonic() + interval.total_seconds()
        yield action()
        sleep(max(0.0, next_run_at - monotonic()))

"""State that a Python worker keeps between the tasks of one job."""

from __future__ import annotations

import threading
from collections.abc import Callable
from typing import Any

# Shorter tasks share a state; longer ones lose little by making it again.
KEPT_SECONDS = 10.0

_STATE: dict[str, Any] = {}
_TIMERS: list[threading.Timer] = []


def worker_state(job: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when this worker first asked for the job's state.

    It only saves work: a task on a new worker makes the state again. One job's state
    is kept at a time, and only for ``KEPT_SECONDS`` after a task asked for it, so that
    idle workers leave their memory to the jobs that follow.
    """
    while _TIMERS:
        _TIMERS.pop().cancel()
    state = _STATE.get(job)
    if state is None:
        _STATE.clear()
        state = make()
    _STATE[job] = state
    _TIMERS.append(threading.Timer(KEPT_SECONDS, _STATE.clear))
    _TIMERS[0].daemon = True
    _TIMERS[0].start()
    return state

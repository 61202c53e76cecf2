"""Speculatively execute many iterations of a recurrence per pass over the data.

Gradient descent, ADMM and EM each need a sum over the whole table at a point that the previous
iteration produces, which would cost one scan per iteration. Instead, upcoming points are predicted
from a cheap approximation of the table, and one scan computes the exact sums at all of them.
The iterations are then replayed on those sums. An iteration is confirmed only if its point matches
the one its sums were computed at, up to rounding; the rest of the replay becomes the next, more
accurate prediction.

The result matches the sequential recurrence. A poor prediction adds passes but never reduces accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, islice
from typing import Any, NamedTuple, Protocol

# Limit on speculative iterations per pass, as a multiple of the average number confirmed per pass.
_SPECULATION_FACTOR = 8


class Step(NamedTuple):
    """The result of one iteration: the new state, a request for its sums, and whether the supplied sums were exact."""

    state: Any
    request: Any
    exact: bool


class Recurrence(Protocol):
    """An iterative algorithm whose states have a ``finished`` attribute."""

    def measure(self, requests: Sequence) -> Sequence:
        """Compute exact sums for all requests in one pass."""

    def guess(self, state: Any, latest: Any | None) -> Any:
        """Estimate the sums that ``state`` needs from the latest measured sums."""

    def step(self, state: Any, sums: Any) -> Step:
        """Apply one iteration."""


def run_speculatively(
    recurrence: Recurrence, initial_states: Sequence, horizon: int
) -> Iterator[list[list]]:
    """Run the recurrence to completion from each initial state, sharing passes across runs.

    After each pass, yields the newly confirmed states of every run. ``horizon`` is the maximum
    number of iterations measured per run in one pass.
    """
    states = list(initial_states)
    measured: list[list] = [[] for _ in states]
    n_passes, confirmed_counts = 0, [0] * len(states)
    while True:
        confirmed, requests = [], []
        for run, state in enumerate(states):
            budget = (
                _SPECULATION_FACTOR * confirmed_counts[run] // n_passes
                if n_passes > 3
                else horizon
            )
            new_states, run_requests = _confirm_and_speculate(
                recurrence, state, measured[run], min(horizon, max(budget, 4))
            )
            states[run] = new_states[-1] if new_states else state
            confirmed_counts[run] += len(new_states)
            confirmed.append(new_states)
            requests.append(run_requests)
        if any(confirmed):
            yield confirmed
        if not any(requests):
            return
        results = iter(recurrence.measure(list(chain(*requests))))
        measured = [
            list(islice(results, len(run_requests))) for run_requests in requests
        ]
        n_passes += 1


def _confirm_and_speculate(
    recurrence: Recurrence, state: Any, measured: list, horizon: int
) -> tuple[list, list]:
    """Return the states confirmed by the measured sums, and requests for the subsequent iterations."""
    confirmed, requests = [], []
    while not state.finished and len(requests) < horizon:
        position = len(confirmed) + len(requests)
        is_measured = position < len(measured)
        sums = (
            measured[position]
            if is_measured
            else recurrence.guess(state, measured[-1] if measured else None)
        )
        state, request, is_exact = recurrence.step(state, sums)
        if is_measured and is_exact and not requests:
            confirmed.append(state)
        else:
            requests.append(request)
    return confirmed, requests

"""Rate limiting and retry policies for outbound requests."""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from ferryline.settings import require_positive


class Clock(Protocol):
    """A time source that reports seconds elapsed since its creation and supports sleeping."""

    def now(self) -> float: ...

    def sleep(self, seconds: float) -> None: ...


class SystemClock:
    """A clock backed by the system's monotonic time."""

    def __init__(self) -> None:
        self._start = time.monotonic()

    def now(self) -> float:
        return time.monotonic() - self._start

    def sleep(self, seconds: float) -> None:
        time.sleep(max(seconds, 0))


class VirtualClock:
    """A simulated clock that advances only on ``sleep`` and never blocks, so schedules run instantly."""

    def __init__(self) -> None:
        self._now = 0.0

    def now(self) -> float:
        return self._now

    def sleep(self, seconds: float) -> None:
        self._now += max(seconds, 0)


@dataclass(frozen=True)
class RateLimit:
    """Allows at most ``per_minute`` requests in any one-minute sliding window, across all workers.

    Each worker's quota is proportional to its request count, so all finish together and idle workers waste
    no capacity. A worker waits one interval before every request, including its first. Workers need no
    coordination, so the limit also holds across task retries and across consecutive stages of
    searches, reads or writes.
    """

    per_minute: int = 100
    workers: int = 5

    def __post_init__(self) -> None:
        require_positive(per_minute=self.per_minute, workers=self.workers)
        if 2 * self.workers > self.per_minute + 1:
            raise ValueError(
                "there can be only half as many workers as requests per minute"
            )

    def intervals(self, request_counts: Mapping[int, int]) -> dict[int, float]:
        """Return the interval between requests in seconds for each worker, given its request count.

        All workers may send at the same moment, so one request per additional worker is reserved as
        headroom, along with a margin of 0.1 seconds per minute.
        """
        total_seconds = (
            sum(request_counts.values()) * 60.1 / (self.per_minute - self.workers + 1)
        )
        return {
            worker: total_seconds / count for worker, count in request_counts.items()
        }


@dataclass(frozen=True)
class RetryPolicy:
    """Retries rate-limited (429) and server error (5xx) responses with exponential backoff.

    Timeouts are not retried, because the write may have been applied. A 429 also adds the destination's
    ``Retry-After`` delay, even after the final attempt, so that the next request is not throttled.
    """

    max_attempts: int = 4
    first_wait: int = 2
    max_wait: int = 60
    default_retry_after: int = 10

    def __post_init__(self) -> None:
        require_positive(max_attempts=self.max_attempts)

    def deserves_retry(self, status: int | None) -> bool:
        return status is not None and (status == 429 or status >= 500)

    def wait_after(self, attempt: int, status: int, retry_after: int | None) -> int:
        """Return the number of seconds to wait after a retryable failure."""
        retry_after_seconds = (
            self.default_retry_after if retry_after is None else retry_after
        )
        backoff = min(self.first_wait * 2 ** (attempt - 1), self.max_wait)
        return (retry_after_seconds if status == 429 else 0) + (
            backoff if attempt < self.max_attempts else 0
        )


SINGLE_ATTEMPT = RetryPolicy(max_attempts=1)

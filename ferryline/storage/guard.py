"""Lease-based locking that allows one writer per table at a time.

The writer holds a short lease that a background heartbeat thread renews. A run can therefore take
arbitrarily long, while a killed run blocks at most one poll.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import timedelta

from ferryline.storage.folders import Folder

logger = logging.getLogger(__name__)

LEASE_DURATION = timedelta(minutes=2)
RENEWALS_PER_LEASE = 4


class ConcurrentWriteError(RuntimeError):
    """Raised when another job is writing to the table or has modified it first."""


class Lease:
    """A write lock held by the owner of the latest entry in ``folder`` until that entry expires."""

    def __init__(self, folder: Folder, owner: str, length: timedelta):
        self._folder = folder
        self._owner = owner
        self._seconds = length.total_seconds()
        self._lock = threading.Lock()
        self._number, latest_entry = folder.newest_entry()
        if (
            latest_entry
            and latest_entry["owner"] != owner
            and latest_entry["until"] > time.time()
        ):
            raise ConcurrentWriteError(
                f"{folder.path} is held by {latest_entry['owner']}"
            )
        self.renew()

    def renew(self) -> None:
        """Extend the lease, or raise if another writer has acquired it since the last renewal."""
        if not self._record(until=time.time() + self._seconds):
            raise ConcurrentWriteError(
                f"{self._owner} has lost {self._folder.path} to another writer"
            )

    def release(self) -> None:
        self._record(until=0)

    def renew_until(self, stop_event: threading.Event) -> None:
        while not stop_event.wait(self._seconds / RENEWALS_PER_LEASE):
            try:
                self.renew()
            except ConcurrentWriteError:
                return
            except Exception:
                logger.warning(
                    "could not renew %s; trying again", self._folder.path, exc_info=True
                )

    def _record(self, until: float) -> bool:
        with self._lock:
            created = self._folder.create_entry(
                self._number + 1, {"owner": self._owner, "until": until}
            )
            self._number += created
            return created


_active_leases: ContextVar[Mapping[str, Lease]] = ContextVar("held_leases")


def get_active_lease(folder: Folder) -> Lease | None:
    """Return the lease on ``folder`` held in the current context, if any."""
    return _active_leases.get({}).get(folder.path)


@contextmanager
def sole_writer(
    folder: Folder, owner: str, length: timedelta = LEASE_DURATION
) -> Iterator[Lease]:
    """Acquire and hold the lease on ``folder``. A restart with the same ``owner`` reacquires it immediately."""
    lease = Lease(folder, owner, length)
    stop_event = threading.Event()
    heartbeat_thread = threading.Thread(
        target=lease.renew_until, args=(stop_event,), daemon=True
    )
    heartbeat_thread.start()
    token = _active_leases.set({**_active_leases.get({}), folder.path: lease})
    try:
        yield lease
    finally:
        _active_leases.reset(token)
        stop_event.set()
        heartbeat_thread.join()
        lease.release()

"""Statuses, limits and settings for the queue sync and the invoice sync."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

PENDING = "PENDING"
IN_PROGRESS = "IN_PROGRESS"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
QUEUE_STATUSES = (PENDING, IN_PROGRESS, SUCCESS, FAILED)

# Outcomes that leave a claimed change IN_PROGRESS.
SKIPPED = "SKIPPED"
UNACKNOWLEDGED = "UNACKNOWLEDGED"

# Status of a change that was moved from the queue to the dead-letter table.
DEAD = "DEAD"

DEALS = "deals"

POLL_INTERVAL = timedelta(minutes=5)
RUN_TIMEOUT = timedelta(seconds=540)
MAX_ERROR_LENGTH = 1024


def require_positive(**limits: int | None) -> None:
    """Raise ``ValueError`` if any limit is less than 1. ``None`` means unlimited."""
    for name, value in limits.items():
        if value is not None and value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


@dataclass(frozen=True)
class QueueSettings:
    """Settings for how a run selects queued changes and batches them into requests.

    Attributes:
        window: Lookback window of a run. ``None`` selects changes of any age.
        max_rows: Maximum number of changes per run, oldest first. ``None`` means unlimited.
        batch_size: Number of items per request.
        max_failures: Number of failed runs after which a change's retries are exhausted.
        shards: Number of senders per object type. All changes to one key go to the same sender.
        keep_order: Send each shard's requests sequentially, so that a newer change is never
            delivered before an older one. If false, any worker may send any request.
        answer_repeats: Record an outcome for every item when a request contains duplicate keys. If
            false, only the last item for each key gets an outcome and the earlier ones stay claimed.
        fold: Compact all changes to a record into one item with the latest value of each property,
            and give them the same outcome. A hot record then needs no more requests than any other.
    """

    window: timedelta | None = timedelta(minutes=10)
    max_rows: int | None = 5000
    batch_size: int = 100
    max_failures: int = 5
    shards: int = 1
    keep_order: bool = True
    answer_repeats: bool = False
    fold: bool = False

    def __post_init__(self) -> None:
        require_positive(
            max_rows=self.max_rows,
            batch_size=self.batch_size,
            max_failures=self.max_failures,
            shards=self.shards,
        )

    def cutoff(self, as_of: datetime) -> datetime | None:
        """Return the earliest change time within the lookback window of a run at ``as_of``."""
        return None if self.window is None else as_of - self.window


# The scheduled run at each poll sends a bounded number of recent changes, in order.
SCHEDULED_SETTINGS = QueueSettings()

# Backlog runs send from many workers in parallel. Only the compacted variant also prevents
# out-of-order writes to a record, since each record then gets a single write.
BACKLOG_SETTINGS = QueueSettings(window=None, max_rows=None, keep_order=False)
COMPACTED_BACKLOG_SETTINGS = QueueSettings(
    window=None, max_rows=None, keep_order=False, fold=True
)

# In streaming, every change gets its own outcome, so results do not depend on micro-batch boundaries.
CONTINUOUS_SETTINGS = QueueSettings(
    window=None, max_rows=None, shards=16, answer_repeats=True
)


@dataclass(frozen=True)
class TransitionRule:
    """A transition named ``label`` from the stored status ``previous`` to the observed status ``current``."""

    label: str
    previous: str
    current: str


@dataclass(frozen=True)
class DealUpdate:
    """The update that a transition writes to the invoice's deal.

    A ``value`` of ``None`` resolves to the won stage of the deal's pipeline. The write timestamp
    is appended to ``note``.
    """

    property: str
    value: str | None
    note: str


# A quote (QO) becomes a work order (WO), which is then invoiced (IN).
INVOICE_RULES = (
    TransitionRule("QO_TO_WO", previous="QO", current="WO"),
    TransitionRule("WO_TO_IN", previous="WO", current="IN"),
)

# The property, value and audit note that the destination expects for each transition.
INVOICE_UPDATES = {
    "QO_TO_WO": DealUpdate("dealstage", None, "WON (QO→WO) - "),
    "WO_TO_IN": DealUpdate("status_code", "Install Completed", "Install Completed - "),
}


@dataclass(frozen=True)
class TransitionSettings:
    """Settings for the status transitions that the invoice sync handles and the updates it writes.

    Attributes:
        won_stages: The stage that means "won" in each deal pipeline.
        rules: The status transitions that trigger an update.
        updates: The deal update for each rule label.
        key_property: The deal property that holds the invoice ID.
        note_property: The deal property that receives the audit note.
        keys_per_search: Number of invoice IDs per search request.
    """

    won_stages: Mapping[str, str] = field(default_factory=dict)
    rules: Sequence[TransitionRule] = INVOICE_RULES
    updates: Mapping[str, DealUpdate] = field(default_factory=INVOICE_UPDATES.copy)
    key_property: str = "job_key"
    note_property: str = "audit_note"
    keys_per_search: int = 100

    def __post_init__(self) -> None:
        require_positive(rules=len(self.rules), keys_per_search=self.keys_per_search)
        missing_labels = sorted({rule.label for rule in self.rules} - set(self.updates))
        if missing_labels:
            raise ValueError(
                f"no deal update is defined for transitions {missing_labels}"
            )
        status_pairs = [(rule.previous, rule.current) for rule in self.rules]
        if len(set(status_pairs)) < len(status_pairs) or any(
            previous == current for previous, current in status_pairs
        ):
            raise ValueError("each rule needs its own pair of two different statuses")

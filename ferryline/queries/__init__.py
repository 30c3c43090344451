"""Every job and report, exposed as a function of ``(spark, folder)`` that returns a DataFrame.

``folder`` is a read-only export of the tables (see :class:`ferryline.sources.inputs.InputTables`).
Jobs run end to end in a sandbox: their tables and journal are written to a new workspace in the
cluster's shared folder, and the export's mirror table simulates the destination.
"""

from datetime import datetime, timezone

# Default run timestamp, used when no ``as_of`` is given.
EXPORT_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)

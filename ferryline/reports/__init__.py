"""Read-only audits and reports on the queue, the invoices and the destination."""

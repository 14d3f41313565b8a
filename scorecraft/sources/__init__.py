"""Sources and sinks: raw-table readers, payment ingest, request parsing, stores."""

from scorecraft.sources.readers import read_accounts, read_payments, read_score_requests
from scorecraft.sources.ingest import (
    clean_payments,
    latest_versions,
    quarantine_payments,
    write_ingest,
)

__all__ = [
    "read_accounts", "read_payments", "read_score_requests",
    "clean_payments", "latest_versions", "quarantine_payments",
    "write_ingest",
]

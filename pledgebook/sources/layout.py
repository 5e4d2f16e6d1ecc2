"""Names of the tables that jobs maintain in a store, in addition to the per-event-type tables."""

QUARANTINE = "quarantine"
REDELIVERIES = "redeliveries"
LOAD_LOG = "load_log"
L1_TRANSACTIONS = "l1_transactions"
PENDING_HASHES = "pending_hashes"
PENDING_LOOKUPS = "pending_lookups"
ANSWERED_LOOKUPS = "answered_lookups"
FAILED_LOOKUPS = "failed_lookups"
COMMITMENTS_VIEW = "commitments_view"
TIMELY_VIEW = "timely_view"
WITHIN_HORIZON = "within_horizon"
GIVEN_UP = "given_up"
DAILY_REPORT = "daily_report"
DAILY_TOTALS = "daily_totals"
REPORT_CUBE = "report_cube"
COMMITMENT_STATUS = "commitment_status"
CANONICAL_TRANSACTIONS = "canonical_transactions"
TRANSACTION_SIGHTINGS = "transaction_sightings"
UNIQUE_EVENTS = "unique_events"
INGEST_LAG = "ingest_lag"
OVERDUE_ALERTS = "overdue_alerts"
AWAITING_VERDICT = "awaiting_verdict"
VERDICT_LEDGER = "verdict_ledger"
VERDICT_WINDOWS = "verdict_windows"
SLASH_ALERTS = "slash_alerts"
BIDDER_SESSIONS = "bidder_sessions"
ACTIVITY_SKETCHES = "activity_sketches"
NAMED_HASH_FILTER = "named_hash_filter"

# All of the names above are reserved and cannot be used for event type tables.
RESERVED_NAMES = frozenset(name for key, name in dict(vars()).items() if key.isupper())

"""Declared schemas of the input tables, the known event types and the commitments view."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
UTC_TIME = TimestampNTZType()

# Bids are unsigned 64-bit wei amounts, which overflow a signed long above 9.22 ETH.
WEI = DecimalType(20, 0)
WEI_TOTAL = DecimalType(38, 0)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# An event's position on the protocol chain; block_time is in epoch milliseconds.
_LOG_FIELDS = {"block_number": LONG, "log_index": LONG, "block_time": LONG}

# Deduplication keys that identify a log, and a transaction within an L1 block.
LOG_IDENTITY = ("block_number", "log_index")
L1_IDENTITY = ("tx_hash", "block_hash")

# If a transaction appears in several L1 blocks, the highest by these columns is the current one.
L1_RECENCY = ("block_number", "block_hash")

UNOPENED = columns(
    commitment_index=TEXT, committer=TEXT, commitment_digest=TEXT, **_LOG_FIELDS
)

OPENED = columns(
    commitment_index=TEXT,
    bidder=TEXT,
    committer=TEXT,
    commitment_signature=TEXT,
    bid=WEI,
    target_block=LONG,
    bid_hash=TEXT,
    decay_start_timestamp=LONG,
    decay_end_timestamp=LONG,
    dispatch_timestamp=LONG,
    txn_hash=TEXT,
    reverting_tx_hashes=TEXT,
    bid_signature=TEXT,
    shared_secret_key=TEXT,
    **_LOG_FIELDS,
    # Fields of the protocol transaction that emitted the event, not the committed L1 transaction.
    extra_data=TEXT,
    to_address=TEXT,
    from_address=TEXT,
    nonce=LONG,
    tx_type=INT,
    block_hash=TEXT,
    base_fee_per_gas=LONG,
    gas_used_block=LONG,
    max_priority_fee_per_gas=LONG,
    max_fee_per_gas=LONG,
    effective_gas_price=LONG,
    gas_used=LONG,
)

PROCESSED = columns(commitment_index=TEXT, is_slash=BOOLEAN, **_LOG_FIELDS)

NEW_L1_BLOCKS = columns(l1_block_number=LONG, winner=TEXT, **_LOG_FIELDS)

# Unlike in the protocol's logs, block_time is in epoch seconds here.
L1_TRANSACTIONS = columns(
    tx_hash=TEXT,
    block_number=LONG,
    block_time=LONG,
    extra_data=TEXT,
    to_address=TEXT,
    from_address=TEXT,
    nonce=LONG,
    tx_type=INT,
    block_hash=TEXT,
    base_fee_per_gas=LONG,
    gas_used_block=LONG,
    parent_beacon_block_root=TEXT,
    max_priority_fee_per_gas=LONG,
    max_fee_per_gas=LONG,
    effective_gas_price=LONG,
    gas_used=LONG,
)

EVENT_FEED = columns(
    delivery_id=LONG, polled_at=UTC_TIME, event_name=TEXT, **_LOG_FIELDS, payload=TEXT
)

PAGE_REQUESTS = columns(
    request_id=LONG,
    page_number=INT,
    page_limit=INT,
    bid_hash=TEXT,
    block_number_l1=LONG,
)

REPORT_REQUESTS = columns(
    request_id=LONG,
    requested_at=UTC_TIME,
    bidders=ArrayType(TEXT),
    providers=ArrayType(TEXT),
    past_days=INT,
)

CHAIN_TABLES = {
    "unopened": UNOPENED,
    "opened": OPENED,
    "processed": PROCESSED,
    "new_l1_blocks": NEW_L1_BLOCKS,
    "l1_transactions": L1_TRANSACTIONS,
}

INPUT_TABLES = {
    **CHAIN_TABLES,
    "event_feed": EVENT_FEED,
    "page_requests": PAGE_REQUESTS,
    "report_requests": REPORT_REQUESTS,
}

# Event names as emitted by the protocol's contracts.
UNOPENED_EVENT = "UnopenedCommitmentStored"
OPENED_EVENT = "OpenedCommitmentStored"
PROCESSED_EVENT = "CommitmentProcessed"
NEW_L1_BLOCK_EVENT = "NewL1Block"
DEPOSIT_EVENT = "DepositMade"
STAKE_EVENT = "StakeChanged"

KNOWN_EVENTS = {
    UNOPENED_EVENT: UNOPENED,
    OPENED_EVENT: OPENED,
    PROCESSED_EVENT: PROCESSED,
    NEW_L1_BLOCK_EVENT: NEW_L1_BLOCKS,
}

EVENT_BY_TABLE = {
    "unopened": UNOPENED_EVENT,
    "opened": OPENED_EVENT,
    "processed": PROCESSED_EVENT,
    "new_l1_blocks": NEW_L1_BLOCK_EVENT,
}

# The schema contract that consumers of the commitments view rely on.
COMMITMENTS_VIEW = columns(
    commitmentIndex=TEXT,
    committer=TEXT,
    commitmentDigest=TEXT,
    bidder=TEXT,
    isSlash=BOOLEAN,
    commitmentSignature=TEXT,
    bid=WEI,
    inc_block_number=LONG,
    bidHash=TEXT,
    decayStartTimeStamp=LONG,
    decayEndTimeStamp=LONG,
    txnHash=TEXT,
    revertingTxHashes=TEXT,
    bidSignature=TEXT,
    sharedSecretKey=TEXT,
    block_number=LONG,
    block_number_l1=LONG,
    extra_data_l1=TEXT,
    to_l1=TEXT,
    from_l1=TEXT,
    nonce_l1=LONG,
    type_l1=INT,
    block_hash_l1=TEXT,
    timestamp_l1=LONG,
    base_fee_per_gas_l1=LONG,
    gas_used_block_l1=LONG,
    parent_beacon_block_root=TEXT,
    max_priority_fee_per_gas_l1=LONG,
    max_fee_per_gas_l1=LONG,
    effective_gas_price_l1=LONG,
    gas_used_l1=LONG,
    date=UTC_TIME,
    bid_eth=DOUBLE,
    decayed_bid_eth=DOUBLE,
    dispatch_range=LONG,
    decay_multiplier=DOUBLE,
    builder_graffiti=TEXT,
)
OPTIONAL_VIEW_FIELDS = ("revertingTxHashes", "extra_data_l1")

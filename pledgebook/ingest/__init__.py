"""Load the indexer feed into event tables and fetch the L1 transactions they reference."""

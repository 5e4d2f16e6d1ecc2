"""Input readers, table storage and catalog metadata."""

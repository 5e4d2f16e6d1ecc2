"""Structured Streaming jobs.

By default, late rows are never dropped, so results don't depend on arrival order, micro-batch
boundaries or restarts. As a result, state grows without bound in RocksDB on the executors' disks.
To evict old state, set a ``horizon`` in the job's ``Schedule``.
"""

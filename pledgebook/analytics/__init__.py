"""Market analytics computed directly from the event logs.

Unlike the reports on the commitments view, these deduplicate commitments (keeping the latest log
unless stated otherwise), use UTC calendar days, and lowercase addresses before comparing them.
"""

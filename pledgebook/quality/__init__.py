"""Data quality checks that explain missing or duplicated rows in the commitments view."""

"""The commitments view, and the pages, reports and exports that are served from it."""

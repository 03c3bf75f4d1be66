"""Composed plans: curation, loading, reports, refresh and the runnable jobs."""

"""Structured Streaming versions of the sync, triage, redemption and token jobs."""

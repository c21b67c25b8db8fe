"""End-to-end jobs that chain operators and write next snapshots."""

"""Readers and writers at the edges of the jobs: topic, frame log, snapshots and index."""

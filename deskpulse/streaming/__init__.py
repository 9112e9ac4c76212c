"""Structured Streaming jobs that keep the call, metric and ticket tables current.

Each job reads its landing as a file stream, keeps its progress and state in a
checkpoint folder, and writes through the exactly-once file sink or an
idempotent ``foreachBatch`` (each micro-batch overwrites its own folder, so a
replayed batch after a restart replaces what it wrote before).
"""

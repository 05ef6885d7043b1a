"""Continuous detectors over logs read as streams.

Each detector reads export files as they arrive and appends findings to a
sink exactly once, also across a stop and restart.  Deduplication state is
kept in tables on the shared folder, or, for per-session history, in the
streaming state store.
"""

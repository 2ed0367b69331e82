"""Keyed state on streams and a runner for replayed streams with restarts."""

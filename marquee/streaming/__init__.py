"""Streaming versions of the jobs that survive stops and restarts."""

"""Naive reference implementations of the jobs, and helpers for comparing results."""

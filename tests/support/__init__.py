"""Synthetic data, single-machine reference implementations and assertion helpers for the tests."""

"""Shared test data, reference implementations and assertion helpers."""

"""Shared test data builders, brute-force reference models and comparison helpers."""

"""Shared test data builders and assertion helpers. All generated rows are synthetic."""

"""Shared test utilities: synthetic data, a row-by-row marketplace reference model, and assertion helpers."""

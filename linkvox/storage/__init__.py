"""Durable storage for intermediate results and tables built incrementally across runs."""

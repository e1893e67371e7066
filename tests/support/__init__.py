"""Shared test helpers: input builders, pure-Python reference decoders, and table comparisons."""

"""Readers and writers. Paths are always passed as arguments, and reads use explicit schemas."""

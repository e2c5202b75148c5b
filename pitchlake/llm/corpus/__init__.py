"""Shared utilities for corpus operators: text arrays, word splitting, sharding and corpus-wide counts."""

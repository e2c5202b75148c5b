"""Data sources and storage: raw JSON directories, feed tables and the warehouse."""

"""Incremental table maintenance for inserted, updated and deleted trips."""

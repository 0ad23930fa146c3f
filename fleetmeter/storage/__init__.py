"""Parquet table storage with safe overwrites, updates and catalog registration."""

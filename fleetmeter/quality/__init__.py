"""Data quality tests and audits for the source and its downstream layers."""

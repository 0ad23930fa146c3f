"""Sketch-based and bootstrap estimates with quantified error."""

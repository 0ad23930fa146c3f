"""Tests for the training-data operators. All texts, hosts and chat turns built here are synthetic."""

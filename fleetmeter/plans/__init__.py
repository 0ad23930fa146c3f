"""Orchestration of model builds in a warehouse: full, selective, test-gated or resumed after an interruption."""

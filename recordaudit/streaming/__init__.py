"""Structured Streaming jobs: extract lines applied to the master and re-audited as they arrive."""

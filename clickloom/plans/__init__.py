"""Execution patterns that keep jobs balanced and restartable: ordering, lookups, checkpoints, block-wise processing."""

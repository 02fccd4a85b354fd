"""Scheduled batch jobs. Each one is safe to rerun after an interruption."""

"""Readers and writers for raw lines, sparse and tab-separated text, saved models, predictions and stored tables."""

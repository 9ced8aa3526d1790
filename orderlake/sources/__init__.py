"""Readers for the topic log, the raw archive, the item catalog and databases."""

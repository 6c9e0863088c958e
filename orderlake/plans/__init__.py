"""Logical plans of the warehouse: the order load, staging, gold models, incremental fact and reports."""

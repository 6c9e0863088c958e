"""Operators of the order flow: batch validation, upsert, ledger, quality checks, key numbering, pricing."""

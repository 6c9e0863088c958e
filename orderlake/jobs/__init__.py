"""End-to-end jobs: bootstrap load, idempotent daily load, gated refresh, landing to gold."""

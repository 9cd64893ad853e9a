"""Readers of landed payloads, the CSV stage and the stored-table sink."""

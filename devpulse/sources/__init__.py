"""Schemas, readers and writers for hourly files, packs, tables, ledgers and shared storage."""

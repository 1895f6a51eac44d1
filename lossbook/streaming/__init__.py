"""Streaming jobs that incrementally update tables from ledger bookings and policy messages."""

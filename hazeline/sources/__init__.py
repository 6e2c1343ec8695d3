"""Readers for landing tables and topics, and table storage."""

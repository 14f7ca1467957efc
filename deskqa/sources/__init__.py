"""Readers and writers for ticket, document and result tables."""

"""Readers and writers for payment data."""

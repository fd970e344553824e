"""Readers for the message log and the bookkeeping tables."""

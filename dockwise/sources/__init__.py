"""Readers of the raw tables and landed feeds, and the stored-table layer."""

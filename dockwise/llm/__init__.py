"""Preparing text for language-model training: filters, deduplication,
decontamination, tokenisation and chat formatting.

Each module holds one operator, a function from DataFrame to DataFrame that
keeps its real output (texts, spans, windows, token ids).  ``jobs`` applies
the operators to stored tables and derives compact digests from their output.
"""

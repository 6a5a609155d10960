"""Readers and writers for the lender's tables, files and saved artefacts."""

"""Readers for delivered files and writers for published catalog tables."""

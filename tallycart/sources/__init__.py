"""Readers for the shop's tables and files, and writers for results."""

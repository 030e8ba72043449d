"""Readers for model outputs, and writers for reports, maps and stored tables."""

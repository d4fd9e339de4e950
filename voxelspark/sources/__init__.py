"""Readers for the scan, trace, patch and prediction tables."""

"""Readers and writers for input tables, CSV files, saved models and versioned output directories."""

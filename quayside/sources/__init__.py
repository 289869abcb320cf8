"""Readers for the input data, and readers and writers for the lake tables."""

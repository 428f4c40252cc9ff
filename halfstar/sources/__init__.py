"""Readers for delimited files and site tables, and storage for results and intermediate data."""

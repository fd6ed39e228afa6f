"""Readers for Parquet tables, directories of text files, JSON settings and the price feed."""

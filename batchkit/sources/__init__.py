"""Readers: pipe-delimited extracts, plain text files and generated TPC-H tables."""

"""Readers for input tables and files, and storage for results in the output directory."""

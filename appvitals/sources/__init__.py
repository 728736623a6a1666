"""Readers that load files, tables and databases into DataFrames with an explicit schema."""

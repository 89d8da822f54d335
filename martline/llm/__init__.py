"""Operators for preparing training text at corpus scale.

Extraction, near and exact duplicate removal, benchmark decontamination,
vector search, token counting, sequence packing and trained scorers. Every
operator takes DataFrames and column names; `jobs` applies them to a folder
of Parquet tables.
"""

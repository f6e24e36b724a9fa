"""Batch pipelines composed from the operators.

Each plan takes DataFrames (and output paths where it writes) and returns a
DataFrame; ``repopulse.jobs`` binds them to a folder of tables.
"""

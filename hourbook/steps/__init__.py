"""Intermediate results of the two jobs, exposed as standalone queries.

Use these to trace an unexpected registry value through each step of the pipeline. Each query is
named after the operator it applies, and runs it on the full input tables.
"""

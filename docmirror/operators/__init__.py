"""Whole-table operators of the sync engine.

Each takes and returns DataFrames; none collects data rows to the driver.
"""

"""Batch jobs. Each runs independently on a `Warehouse` and shares data only through tables.

A job writes its results to tables named `report_*` and returns the main one.
"""

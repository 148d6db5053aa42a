"""Storage-agnostic DataFrame transformations.

The few functions that run Python in tasks are closures, so executors do not need this package installed.
"""

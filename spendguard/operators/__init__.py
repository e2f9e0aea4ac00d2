"""Operators: functions from DataFrames to DataFrames, one per piece of the service's data work.

Spend and alerts, reports, views, cleaning of uploads, validation of requests, table changes,
and currency conversion. None of them reads files or starts an action of its own, except the
bounded key counts that decide whether a lookup side may be broadcast.
"""

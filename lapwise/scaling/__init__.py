"""Exact, skew-resistant operations for groups of any size.

A single very large race, season or popular circuit may hold a third of all rows. A plain window or ``percentile``
over such a group runs in a single task. These functions return the same results while distributing the group
across the cluster.
"""

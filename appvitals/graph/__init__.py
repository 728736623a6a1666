"""Iterative algorithms on the contact graph.

Each iteration runs a few joins and aggregations and writes its result to the shared checkpoint directory. This
truncates lineage and limits recomputation after an executor failure to one iteration. Joins on high-degree
nodes (hubs), such as a support account, are salted to mitigate skew.
"""

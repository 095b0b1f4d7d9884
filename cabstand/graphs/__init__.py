"""Graph analytics on taxi zones.

Spark aggregates trips to one edge weight per route, the only step that scales with data volume.
The resulting graph has at most 263 nodes and is solved as a matrix on the driver in milliseconds;
iterative joins would require a cluster-wide shuffle per iteration.
"""

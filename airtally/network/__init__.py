"""Graph analyses of the route network.

A single aggregation reduces the flights to edges. The graph algorithms run on those edges,
and the iterative ones write a reliable checkpoint after every iteration.
"""

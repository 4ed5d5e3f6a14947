"""Algorithms on the bipartite user-item graph, in which each rating is an edge."""

"""Reusable DataFrame operators: table writes, graph, sampling and sketches."""

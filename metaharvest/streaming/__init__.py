"""streaming of metaharvest."""

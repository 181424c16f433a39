"""operators of metaharvest."""

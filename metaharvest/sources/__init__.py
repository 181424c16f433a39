"""sources of metaharvest."""

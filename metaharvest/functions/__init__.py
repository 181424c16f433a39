"""functions of metaharvest."""

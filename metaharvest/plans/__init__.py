"""plans of metaharvest."""

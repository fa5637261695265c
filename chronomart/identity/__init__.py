"""Entity resolution: same-as links between accounts of the same person and codes of the same product."""

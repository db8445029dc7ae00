"""DataFrame transformations. Those that materialise intermediate results take a workspace."""

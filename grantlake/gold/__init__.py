"""Gold layer: the reporting star schema and the stable grant IDs used as its keys."""

"""Silver layer: normalised, typed tables of projects and their related entities."""

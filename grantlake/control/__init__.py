"""Small JSON control files that share run state between jobs."""

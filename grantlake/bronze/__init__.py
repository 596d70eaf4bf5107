"""Bronze layer: project records stored as raw text, exactly as received."""

"""Raw JSON profiling and data quality audits within and across layers."""

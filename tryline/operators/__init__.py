"""DataFrame operators: extraction, ingestion, refinement, quality and analysis."""

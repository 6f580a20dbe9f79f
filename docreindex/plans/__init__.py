"""End-to-end reindex runs composed from the operators."""

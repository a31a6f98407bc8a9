"""End-to-end pipelines: curation, enrichment, extracts, exports, compliance and publishing."""

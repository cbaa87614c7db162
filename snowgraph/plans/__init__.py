"""The named jobs: reports, data-quality checks, layouts, ingest and graph analyses."""

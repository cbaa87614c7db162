"""Reusable DataFrame operators: relational helpers, data-quality checks, graph ops."""

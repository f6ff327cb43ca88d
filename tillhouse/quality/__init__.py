"""Declarative data-quality checks, silver and gold audits, and failure drill-downs."""

"""Data quality: numbered silver checks, a quality gate for order lines, and diagnostics."""

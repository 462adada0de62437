"""Incremental loads that apply new extracts to stored tables without a full rebuild."""

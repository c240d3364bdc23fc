"""Views and audits of the history tables."""

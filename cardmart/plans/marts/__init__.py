"""Aggregate data marts for turnover, locations and document expiry."""

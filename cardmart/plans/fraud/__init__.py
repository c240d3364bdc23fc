"""Fraud rules, the stored fraud report and rule backtests."""

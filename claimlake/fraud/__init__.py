"""Fraud detection: suspicious billing, coding anomalies, duplicate identities and network analysis."""

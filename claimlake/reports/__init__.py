"""Dashboards, cost reports and compliance reports over the current claims."""

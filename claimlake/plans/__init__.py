"""Medallion pipeline jobs: bronze ingestion, promotion to silver and quarantine, and gold views."""

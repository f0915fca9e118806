"""Quality checks, curated tables and fraud analytics for health insurance claims, on Spark."""

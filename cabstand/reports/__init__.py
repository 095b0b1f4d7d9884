"""Read-only reports on the inbox, data quality, job runs and trips."""

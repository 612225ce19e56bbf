"""Multi-stage jobs: raw logs to reports, publishing and backfills."""

"""Report plans, dashboard tables, history jobs, audits, estimates, snapshots and SQL."""

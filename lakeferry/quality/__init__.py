"""Data profiling, audits and reconciliation for use before and after a migration."""

"""Health checks, trends and dashboard data built from counts and steps logged by migration runs."""

"""Business reports on the wide table."""

"""Keep migrated tables correct and up to date while the legacy system is still running."""

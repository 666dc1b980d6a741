"""Entity resolution: find legacy records that refer to the same person, hotel or trip."""

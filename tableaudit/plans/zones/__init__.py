"""Reports on individual zones and the zone hierarchy."""

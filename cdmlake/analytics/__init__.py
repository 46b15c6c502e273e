"""Clinical reports, estimates and models over conformed tables."""

"""Jobs that analyze prices and spend."""

"""Jobs that compare suppliers and support sourcing decisions."""

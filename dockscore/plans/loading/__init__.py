"""Jobs that validate the source tables and incrementally update their stored copies."""

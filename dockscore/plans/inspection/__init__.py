"""Jobs that analyze received lots and their inspection."""

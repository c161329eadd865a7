"""Price, lead-time and quality reports, the scorecards that combine them, and their audits and history."""

"""Planning: a campaign's required and pending runs, and partition plans for skewed shuffles."""

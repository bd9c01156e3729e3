"""Live tables: streaming aggregates that are updated incrementally as files arrive."""

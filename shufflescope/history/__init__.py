"""Build run tables from the history server's application, stage and task documents."""

"""DataFrame -> DataFrame building blocks: replay, checks, cleaning and reports."""

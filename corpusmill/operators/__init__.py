"""DataFrame -> DataFrame steps of the corpus pipeline."""

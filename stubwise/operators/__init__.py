"""DataFrame -> DataFrame operators over the corpus, graph and log tables."""

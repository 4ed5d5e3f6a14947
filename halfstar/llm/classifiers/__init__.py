"""Document classifiers trained on labelled rows of the corpus."""

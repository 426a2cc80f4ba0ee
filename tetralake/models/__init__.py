"""Call language models from Spark tasks. Models are supplied by the caller."""

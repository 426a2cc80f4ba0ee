"""LLM training data preparation: filtering, deduplication, tokenization and sharding.

Documents are rows with an integer `doc_id` and a `text` column. The rest of the library does not
require this package or its dependencies.
"""

"""Text preprocessing for language-model training: filtering, deduplication, privacy and tokenization.

A corpus is a table with a unique `doc_id` (BIGINT) and a `text` (STRING). Nothing else in the library depends on
this package.
"""

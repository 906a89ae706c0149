"""Text preprocessing for language-model training: filtering, deduplication, tokenization and archiving.

Operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Null text
is treated as empty. Each operator's docstring describes how it handles null and duplicate ids.
"""

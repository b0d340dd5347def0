"""Operators that turn a web crawl into training data for language models. Nothing else in the library depends on them.

Documents have `doc_id` and `text` columns; pages have `page_id`, `url` and `html` columns. Any of these may contain
nulls or duplicates. Reporting operators ignore all other columns, and filtering operators pass them through unchanged,
regardless of their names. Empty input produces an empty result.
"""

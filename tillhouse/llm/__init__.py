"""Operators that turn a text corpus into training data for language models.

They read ``doc_id`` and ``text``, and treat null text as empty. Other columns are ignored
regardless of name, and filters pass them through unchanged. Empty input produces empty output.
"""

from tillhouse.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

"""Operators that prepare text corpora for training language models.

Unless documented otherwise, they read only the ``doc_id`` (integer) and ``text`` columns. Other
columns are ignored regardless of name, and filters pass them through unchanged. Words are
delimited by ASCII whitespace. The rest of the library does not depend on this package.
"""

from causebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)

"""Operators that prepare text corpora for training language models.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Other columns are passed through or
ignored, and are overwritten if they share a name with an output column. Texts are never truncated,
and empty input produces empty output. Words are delimited by ASCII whitespace. Nothing else in the
library depends on this package.
"""

from stayscore.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

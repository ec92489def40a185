"""Operators that prepare text for training language models.

Nothing else in the library depends on this subpackage. Row-wise operators return their input with
new columns, overwriting any existing columns of the same name. Operators that compare rows require
an integer id and deduplicate their input with ``corpus.deduplicate_by_id``.
"""

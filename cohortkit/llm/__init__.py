"""Text corpus preparation: cleaning, scoring and de-duplicating documents
before they are used to train language models.

Every operator takes a ``DataFrame`` with a ``text`` column (and an integer
``doc_id``) and returns a ``DataFrame``. A null text counts as empty, repeated
rows each get their result, an empty table gives an empty result, and other
columns never change what is computed.
"""

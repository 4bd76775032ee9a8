"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

Document operators read the ``doc_id`` (integer) and ``text`` columns. Reporting operators return only ``doc_id`` and
their own output columns, which avoids name collisions with other input columns. Filtering and redaction operators
preserve the input columns. Empty input produces an empty result.
"""

"""Prepare text for language model training: cleaning, deduplication, formatting and packing.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator states otherwise:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, including duplicates and rows with a null id.
- An output column overwrites an input column of the same name; other extra columns are allowed.
- Empty input produces empty output with the usual schema.
- A span is a ``start`` and an exclusive ``end``, as zero-based code point offsets.
"""

from ordermart.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

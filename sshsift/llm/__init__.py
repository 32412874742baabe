"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. All its operators share these conventions:

- Documents are rows with an integer `doc_id` and a `text` column.
- Operators that add columns preserve the other input columns. An input column with the same name
  as an added column is overwritten; no other names are reserved.
- Empty input produces an empty result with the usual schema.
- Results do not depend on how the input is partitioned or ordered.
"""

"""Operators that prepare a text corpus for training a language model.

All operators handle edge cases the same way:

- Null text is treated as empty, and empty input produces empty output.
- Very long texts are never truncated. Each is processed on its own, using up to about 25 times its size in memory.
- Row-wise operators process every row, regardless of its id.
- Cross-document operators identify documents by id. They drop rows with a null id and keep one row per id; see
  `joins.deduplicate_by_id`.
- Extra input columns do not affect an operator. Output columns overwrite existing columns of the same name.
"""

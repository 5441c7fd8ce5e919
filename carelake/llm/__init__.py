"""Text corpus preparation for language-model training: extraction, filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- duplicate rows are processed as separate rows, ids may be null or non-unique, and empty input gives empty output;
- operators that add columns overwrite existing columns of the same name and leave all others unchanged;
- operators that return a new table read only the specified columns.
"""

from carelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

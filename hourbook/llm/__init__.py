"""Clean, score, deduplicate and encode text corpora for language model training.

Operators take and return DataFrames; `queries` applies each one to a directory of tables. Unless
documented otherwise:

- An operator reads only the columns it specifies, so other columns may have any name.
- Null text is treated as an empty string, and an empty table produces an empty result.
- IDs aren't treated as keys. Rows with null or duplicate IDs are each evaluated on their content.
"""

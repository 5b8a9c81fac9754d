"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``; null text is treated as empty.
There are two kinds:

- Scorers and encoders process each row independently. They preserve every row and column, and
  their outputs overwrite input columns of the same name.
- Operators that compare or order documents need a unique key. They ignore other columns and rows
  with a null id, and deduplicate by id, keeping the lexicographically greatest text.

Texts are never truncated. A task holds a bounded amount of text in memory, or one oversized text.
"""

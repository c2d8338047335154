"""Text preprocessing for language-model training: filtering, deduplication, mixing, formatting and tokenisation.

The rest of the library does not depend on this package. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- an empty input DataFrame produces an empty result with the usual schema;
- unused columns are ignored or passed through, and an input column with the same name as an
  output column is overwritten.
"""

"""Text corpus preparation for LLM training: extract, filter, deduplicate, mix and pack.

Operators take a DataFrame of documents with a 64-bit `doc_id` and a `text` column. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as empty, and text is never truncated.
- Rows are deduplicated by `doc_id`, keeping the row whose text sorts first.
  Rows with a null id are dropped.
- Ties are broken by the smallest id, and empty input produces empty output.
- Other columns pass through, unless overwritten by a result column of the same name.

Intermediate tables are written under `spark.checkpoint.dir`, so results survive executor loss.
"""

"""Operators that prepare text and embeddings for LLM training. The rest of the library does not depend on them.

Unless documented otherwise, all operators follow these conventions:

- Documents are keyed by ``doc_id`` and vectors by ``vec_id``. Rows with a null id are dropped. Rows are deduplicated
  by id, keeping the one that sorts first on the columns the operator reads.
- Null text is treated as empty. Texts are not chunked, so a task needs memory of up to 30 times the longest text.
- Columns that an operator does not use are ignored, regardless of name. If a column listed in ``keep`` has the same
  name as an output column, the output column takes precedence.
- Empty input produces an empty result with the usual schema.
- All randomness comes from hashing the data with a seed, so results are deterministic across reruns and task retries.
"""

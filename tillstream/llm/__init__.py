"""Operators that turn raw text into training data: filtering, deduplication, mixing and sharding.

Documents are any DataFrame with an integer `doc_id` and a string `text`. Unless an operator says otherwise:

- Null text is treated as empty, and there is no limit on text length.
- IDs may be null, and duplicate IDs or rows are allowed. Each input row is evaluated and reported separately.
- Extra columns are ignored regardless of name, and operators that return documents pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

"""Operators that turn crawled pages and documents into training data for language models.

Documents are rows with `doc_id` and `text`. Unless an operator documents otherwise, null text is treated as empty,
null IDs sort first, duplicate rows each produce their own result, and empty input produces empty output. Other
columns never affect the result, regardless of their names. When they are passed through, an output column overwrites
an input column of the same name.
"""

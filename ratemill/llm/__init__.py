"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it.

Document operators read the columns `doc_id` (an integer) and `text`; web page operators read
`page_id`, `url` and `html`. Reports ignore all other columns, and filters pass them through
unchanged, regardless of name. Empty input produces an empty result with the usual schema.
"""

"""Text operators that turn a crawled corpus into language-model training data.

Each module holds one operator with its own interface; ``jobs`` applies them to the
``documents`` and ``pages`` tables. Nothing outside this subpackage imports it.
"""

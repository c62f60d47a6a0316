"""Operators that prepare large text collections for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them
to the tables of a dataset folder.
"""

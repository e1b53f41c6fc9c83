"""Text and embedding operators for preparing training data.

Each module holds one operator with its own interface; ``jobs`` applies them to
the tables of a data folder.
"""

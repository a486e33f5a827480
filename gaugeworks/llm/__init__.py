"""Operators that prepare a text corpus for training language models.

Each operator reads only ``doc_id`` and ``text`` from its input DataFrame, so other column names
can't cause collisions. Operators that filter or rewrite documents preserve all input columns. An
empty input always produces an empty result with the usual schema.
"""

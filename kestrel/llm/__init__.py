"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents or vectors;
``queries`` applies them to whole tables with their production settings.
"""

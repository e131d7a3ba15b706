"""Operations that prepare text, chat, page and vector tables for model training.

Each module holds one operator with its own interface on DataFrames; ``jobs``
applies them to a folder of tables. Nothing else in the library needs this
subpackage.
"""

"""Operations that prepare a training corpus for a language model.

Each module holds one operator with a general interface; ``queries`` applies
them, with production parameters, to the whole ``documents`` and ``pages``
tables.  Nothing else in the library imports this package.
"""

"""Preparation of text corpora for language-model training.

Every module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies each of them to the tables of a corpus folder.  Nothing
else in the library imports this package.
"""

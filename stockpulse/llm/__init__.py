"""Operations of a training-data pipeline over a corpus of documents.

Nothing else in the library imports this package.  Every operator takes and
returns DataFrames; ``jobs`` applies them to the tables of a data folder.
"""

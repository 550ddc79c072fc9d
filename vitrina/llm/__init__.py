"""Operations that turn a table of documents into training data.

Every module takes and returns DataFrames; ``queries`` applies each operation to whole tables.
"""

"""Operations on document collections for language-model training data.

Each module holds one operator as a function from DataFrame to DataFrame, and
the job that applies it to a folder of tables. Operators read only the columns
they name, so further columns of their input, whatever their names, never
clash with working columns.
"""

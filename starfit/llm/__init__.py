"""Text operators for preparing language-model training data.

Each module holds one operator and the job that applies it to the tables of a
data folder. Nothing else in the library imports this package.
"""

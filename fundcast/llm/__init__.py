"""Corpus preparation for language-model training: filtering, de-duplication, cleaning, mixing and formatting.

Each module holds one operator over any DataFrame of texts; ``jobs`` applies
them to the tables of a data folder.  Nothing else in the library needs this
package.
"""

"""Operators for preparing text collections to train language models.

Each module holds one operator that takes a DataFrame of texts; ``jobs``
applies them to the stored tables.  Nothing else in the library imports this
package.
"""

"""Operators that turn a web crawl into training data for language models.

The subpackage is optional: nothing else in the library imports it.
"""

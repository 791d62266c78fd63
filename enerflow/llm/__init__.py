"""Operators that prepare text for training language models, and the jobs that apply them.

Each module holds one operator; ``jobs`` applies them to the tables of a
folder. Nothing else in the library imports this subpackage.
"""

"""Operators that turn a raw text corpus into training data.

Each module holds one operator as DataFrame-to-DataFrame functions, followed by
the job that applies it to the tables of a corpus folder.
"""

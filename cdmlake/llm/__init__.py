"""Operators that prepare text corpora for training language models."""

from cdmlake.session import ship_with_tasks

ship_with_tasks(__name__)

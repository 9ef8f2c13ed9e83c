"""Operators that prepare a text corpus for language-model training, and the queries over them."""

from filingflow._workers import ship_package

ship_package()

"""Training data preparation for language models: extraction, filtering, deduplication, formatting and packing.

The rest of the library does not depend on this package. See ``README.md`` in this directory for the operators.
"""

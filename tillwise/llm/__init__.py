"""Text corpus preparation for language model training. See this subpackage's ``README.md``.

Nothing else in the package depends on this subpackage.
"""

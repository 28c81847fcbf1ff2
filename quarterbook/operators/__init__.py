"""DataFrame-to-DataFrame transformations.

Operators do not take file paths. Those that reuse an intermediate result or need its size
eagerly materialize it in the session's shared directory.
"""

"""DataFrame-to-DataFrame transformations that perform no file or table I/O."""

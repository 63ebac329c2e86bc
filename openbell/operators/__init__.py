"""DataFrame-to-DataFrame operators that perform no file I/O."""

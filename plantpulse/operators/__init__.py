"""DataFrame -> DataFrame operators; none does I/O, all work on streams too."""

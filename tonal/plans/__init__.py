"""Jobs: operators wired to stored tables, one function per named job."""

"""Column expressions: time parsing and calendar flags, message codecs."""

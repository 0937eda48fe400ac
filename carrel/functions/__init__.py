"""Column expressions: tokenizers, label cleaning, delimited-field parsing."""
